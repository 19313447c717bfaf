"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of a text's bytes, each keeps its strongest response
(max pooling), and a softmax over these gives the languages' probabilities. A text is cut into
windows of fixed length and its windows' probabilities are averaged, so whole texts count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagebook.llm.tables import drawn_evenly, give_back_memory, held_out
from usagebook.llm.toxicity import parts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of each text in rows of ``WINDOW`` bytes, filled up with zeros, and the text of each row."""
    data = [t.lower().encode() for t in texts]
    rows = [-(-len(d) // WINDOW) for d in data]
    flat = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, rows))
    return np.frombuffer(flat, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), rows)


@dataclass
class Network:
    """``filters[i][k, byte]`` is what a byte at place ``k`` adds to the responses of width ``WIDTHS[i]``."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        # Two neighbouring bytes are looked up at once.
        self.pairs = [[np.ascontiguousarray((f[k][:, None] + f[k + 1][None]).reshape(65536, -1)) for k in range(0, len(f) - 1, 2)]
                      for f in self.filters]

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each row, kept while sliding over the rows together."""
        columns = np.ascontiguousarray(rows.T)
        pair = columns[:-1].astype(np.int32) * 256 + columns[1:]
        best = [np.full((len(rows), FILTERS), -np.inf, np.float32) for _ in WIDTHS]
        sums, part = np.empty((2, len(rows), FILTERS), np.float32)
        for at in range(WINDOW - 1):
            for width, tables, single, top in zip(WIDTHS, self.pairs, self.filters, best):
                if at + width > WINDOW:
                    continue
                np.take(tables[0], pair[at], axis=0, out=sums, mode="clip")
                if width == 3:
                    np.add(sums, np.take(single[2], columns[at + 2], axis=0, out=part, mode="clip"), out=sums)
                if width == 4:
                    np.add(sums, np.take(tables[1], pair[at + 2], axis=0, out=part, mode="clip"), out=sums)
                np.maximum(top, sums, out=top)
        return np.concatenate(best, axis=1)

    def probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One row of language probabilities per text: the mean over its windows.

        Also the mean of each window's highest probability, which is high for a text in several languages.
        """
        rows, owner = windows_of(texts)
        out, best = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for a in range(0, len(rows), 1024):
            p = softmax(self.pooled(rows[a:a + 1024]) @ self.output + self.bias)
            # A last window that is mostly empty says little.
            p *= (rows[a:a + 1024] != 0).sum(1, keepdims=True)
            for k in range(p.shape[1]):
                out[:, k] += np.bincount(owner[a:a + 1024], weights=p[:, k], minlength=len(texts))
            best += np.bincount(owner[a:a + 1024], weights=p.max(1), minlength=len(texts))
        total = np.maximum(out.sum(1), 1e-12)
        return out / total[:, None], best / total


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], languages: list[str], passes: int = 8, rate: float = 0.1, batch: int = 64) -> Network:
    """Fit the network to labelled texts by gradient steps with a rate for each parameter."""
    names = sorted(set(languages))
    rows, owner = windows_of(texts)
    target = np.array([names.index(x) for x in languages])[owner]
    random = np.random.default_rng(0)
    filters = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    output = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    squares = [np.full_like(p, 1e-3) for p in (*filters, output, bias)]
    for _ in range(passes):
        order = random.permutation(len(rows))
        for a in range(0, len(order), batch):
            x, y = rows[order[a:a + batch]], target[order[a:a + batch]]
            # Short texts occur too: now and then only the beginning of a window is shown.
            shown = np.where(random.random(len(x)) < 0.3, random.integers(12, WINDOW, len(x)), WINDOW)
            x = np.where(np.arange(WINDOW) < shown[:, None], x, 0)
            tops, places = [], []
            for f, w in zip(filters, WIDTHS):
                response = sum(f[k][x[:, k:WINDOW - w + 1 + k]] for k in range(w))
                places.append(response.argmax(1))
                tops.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
            pooled = np.concatenate(tops, axis=1)
            error = softmax(pooled @ output + bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = error @ output.T
            slopes = []
            for i, (f, w) in enumerate(zip(filters, WIDTHS)):
                slope = np.zeros_like(f)
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(w):
                    byte = np.take_along_axis(x, places[i] + k, 1)
                    np.add.at(slope[k], (byte, np.arange(FILTERS)[None]), part)
                slopes.append(slope)
            for p, s, g in zip((*filters, output, bias), squares, (*slopes, pooled.T @ error, error.sum(0))):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return Network(names, filters, output, bias)


def learn(docs: DataFrame, sample: int = 4_000, characters: int = 600) -> Network | None:
    """Train on one passage each of about ``sample`` labelled documents, as evenly from all languages as these allow.

    The passage starts anywhere in the document. Held-out documents and rows with a null text or
    language teach nothing; without any labelled row there is no network.
    """
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - characters, F.lit(1))) + 1
    labelled = docs.select("doc_id", "text", "lang").where(~held_out() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    known = drawn_evenly(labelled, sample, "doc_id", "lang").select(
        F.col("text").substr(start.cast("int"), F.lit(characters)).alias("text"), "lang").toArrow().sort_by(
        [("lang", "ascending"), ("text", "ascending")])
    return train(known["text"].to_pylist(), known["lang"].to_pylist()) if len(known) else None


def language(text: str, network: Network | None, docs: DataFrame) -> Column:
    """A struct of ``lang_pred``, its ``score``, and ``certainty``, how clear the language is place by place."""
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double, certainty double")
    def predict(column: pd.Series) -> pd.DataFrame:
        net, names, scores, certain = sent.value, [], [], []
        for texts in parts(column.fillna("").tolist()):
            p, best = net.probabilities(texts) if net else (np.zeros((len(texts), 1)), np.zeros(len(texts)))
            certain += best.tolist()
            for t, k, s in zip(texts, p.argmax(1), p.max(1)):
                known = net is not None and _LETTER.search(t) is not None
                names.append(net.languages[k] if known else UNKNOWN)
                scores.append(float(min(s, 1.0)) if known else 0.0)
        give_back_memory()
        return pd.DataFrame({"lang_pred": names, "score": scores, "certainty": certain})

    return predict(F.col(text))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs(doc_id, text, lang)``.

    The languages are those of labelled documents that are not held out. A null text, a text without
    any letter, and every text if nothing is labelled, gives ``und`` with score 0. Every row gives
    one row, also with repeated or null ids; a null id is not held out.
    """
    found = language("text", learn(docs), docs)
    return docs.select("doc_id", "text").select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
