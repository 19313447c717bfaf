"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: every coordinate has its own learning rate, and an L1
penalty keeps only weights that matter, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagebook.llm.tables import FEWER_CHARACTERS, drawn, give_back_memory, held_out
from usagebook.llm.words import joined_keys, mixed, words_of

BITS = 22


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, word pairs and pairs with one word between, and the text of each."""
    w = words_of(texts)
    keys, owner = [mixed(w.key, 1)], [w.text]
    for gap, salt in ((1, 2), (2, 3)):
        same = np.flatnonzero(w.text[gap:] == w.text[:-gap])
        keys.append(mixed(joined_keys(w.key[same], w.key[same + gap]), salt))
        owner.append(w.text[same])
    return (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


@dataclass
class Model:
    """The features with a weight, in order, their weights, and the intercept."""

    feature: np.ndarray
    weight: np.ndarray
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of the toxic label for each text; a feature counts once per text."""
        total = np.full(len(texts), self.intercept)
        if len(self.feature):
            f, owner = features(texts)
            row = np.minimum(np.searchsorted(self.feature, f), len(self.feature) - 1)
            known = self.feature[row] == f
            pairs = np.unique(owner[known] * len(self.feature) + row[known])
            total += np.bincount(pairs // len(self.feature), weights=self.weight[pairs % len(self.feature)],
                                 minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(texts: Iterable[str], toxic: list[int], alpha: float = 2.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0,
          passes: int = 3) -> Model:
    """Learn weights from labelled texts, one text at a time. Without texts every score is 0."""
    if not len(toxic):
        return Model(np.zeros(0, np.int64), np.zeros(0), -30.0)
    rows = [np.unique(features([t])[0]).astype(np.int32) for t in texts]
    rate = float(np.clip(np.mean(toxic), 1e-3, 1 - 1e-3))
    base = float(np.log(rate / (1 - rate)))
    z, n = np.zeros((2, 1 << BITS), np.float32)

    def weights(f: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[f]) * l1 - z[f]
        return np.where(np.abs(z[f]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[f])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            f = rows[i]
            w = weights(f)
            g = 1 / (1 + np.exp(-np.clip(base + w.sum(), -30, 30))) - toxic[i]
            grown = n[f] + g * g
            z[f] += g - (np.sqrt(grown) - np.sqrt(n[f])) / alpha * w
            n[f] = grown
    kept = np.flatnonzero(np.abs(z) > l1)
    return Model(kept, weights(kept), base)


def learn(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> Model:
    """Train on at most ``sample`` labelled documents, drawn evenly by a hash of their ids.

    Documents whose ids are held out for testing, and rows with a null text or label, teach nothing.
    """
    taught = drawn(labels.select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull()), sample, "doc_id")
    # The sample has a fixed number of rows, so it may go to every task.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(taught), "doc_id").select("text", "toxic")
    known = rows.toArrow().sort_by([("toxic", "ascending"), ("text", "ascending")])
    return train((t.as_py() for t in known["text"]), known["toxic"].to_pylist())


def toxicity(text: str, model: Model, docs: DataFrame) -> Column:
    """The toxicity score of a text column; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        texts = column.fillna("").tolist()
        found = pd.Series(np.concatenate([sent.value.scores(part) for part in parts(texts)] or [np.zeros(0)]))
        give_back_memory()
        return found

    return score(F.col(text))


def parts(texts: list[str], at_once: int = FEWER_CHARACTERS) -> list[list[str]]:
    """The texts in lists that together hold about ``at_once`` characters each."""
    ends = np.cumsum([len(t) for t in texts]) // at_once
    cuts = np.flatnonzero(np.diff(ends)) + 1
    return [texts[a:b] for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability of ``labels.toxic = 1``, learned from documents that are not held
    out. Null and empty texts get the score of a text without any known feature. Every row gives one
    row, also with repeated or null ids; a null id is not held out. Without labels all scores are
    near 0.
    """
    model = learn(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
