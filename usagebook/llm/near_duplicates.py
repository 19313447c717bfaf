"""Near-duplicate documents by the probability Jaccard similarity of their weighted word shingles.

A shingle's weight is how often a document has it. ProbMinHash draws the arrivals of a Poisson
process for each shingle, at a rate equal to its weight, and keeps the first arrival in each of a
number of registers; two documents agree in a register with a probability equal to their
similarity. Documents that agree in a band of registers are compared exactly.

Documents with the same words are one text from the start, so a text copied a million times costs
as much as one. Large groups of similar texts are compared in blocks spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.llm.components import connected, spanning_links
from usagebook.llm.pretokens import hash_spans
from usagebook.llm.tables import FEWER_CHARACTERS, give_back_memory, text_slices, texts_of, tidy, written
from usagebook.llm.words import joined_keys, mixed, shingles_of, words_of

BANDS, ROWS = 24, 5  # at similarity 0.8 a pair shares no band once in 13,000 times
# Texts are compared in blocks of about so many, and fewer if they have more words than this together.
BLOCK, WORDS = 256, 200_000
_UNIT = 2.0 ** -53


@dataclass
class Shingles:
    """Distinct shingles of a batch of texts in order of their text, with their weights."""

    text: np.ndarray
    key: np.ndarray
    weight: np.ndarray


def weighted_shingles(texts: list[str], size: int) -> Shingles:
    s = shingles_of(words_of(texts), len(texts), size)
    order = np.lexsort((s.key, s.text))
    text, key = s.text[order], s.key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    return Shingles(text[first], key[first], np.diff(np.append(first, len(key))).astype(np.float64))


def signatures(s: Shingles, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """For each text and register the shingle that arrives there first."""
    best = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    text, key, weight, time = s.text, s.key, s.weight, np.zeros(len(s.key))
    turn = 0
    while len(key):
        h = mixed(key, 2 * turn)
        time = time - np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT) / weight
        place = text * registers + (mixed(key, 2 * turn + 1) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, place, time)
        first = time == best[place]
        holder[place[first]] = key[first]
        # Arrivals only get later: a shingle is done once all registers of its text hold earlier ones.
        going = time < best.reshape(texts, registers).max(1)[text]
        text, key, weight, time = text[going], key[going], weight[going], time[going]
        turn += 1
    return holder.reshape(texts, registers)


def probability_jaccard(keys_a, weights_a, keys_b, weights_b) -> float:
    """The sum over common shingles i of 1 / sum over all j of max(a_j / a_i, b_j / b_i)."""
    keys = np.union1d(keys_a, keys_b)
    a, b = np.zeros(len(keys)), np.zeros(len(keys))
    a[np.searchsorted(keys, keys_a)] = weights_a
    b[np.searchsorted(keys, keys_b)] = weights_b
    with np.errstate(divide="ignore"):
        ratio = a / b
    order = np.argsort(ratio, kind="stable")
    a, b, ratio = a[order], b[order], ratio[order]
    # For shingle i the first term is the larger one exactly where a_j / b_j is at least a_i / b_i.
    at = np.searchsorted(ratio, ratio, side="left")
    above = np.append(np.cumsum(a[::-1])[::-1], 0)[at]
    below = np.insert(np.cumsum(b), 0, 0)[at]
    both = (a > 0) & (b > 0)
    return float(np.sum(1 / (above[both] / a[both] + below[both] / b[both])))


def connecting_pairs(s: Shingles, texts: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a few texts with at least the given similarity, enough to connect all that such pairs connect."""
    column, uses = np.unique(s.key, return_inverse=True, return_counts=True)[1:]
    total = np.bincount(s.text, weights=s.weight, minlength=texts)
    size = np.bincount(s.text, minlength=texts)
    covered = np.zeros((texts, texts), np.float32)  # how much of a text's weight lies on shingles of the other
    # Only shingles of several texts matter here; they are taken a few thousand at a time.
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    columns = int(column.max(initial=-1)) + 1
    for low in range(0, columns, 4096):
        high = min(low + 4096, columns)
        part = order[slice(*np.searchsorted(column[order], [low, high]))]
        has = np.zeros((texts, high - low), np.float32)
        share = has.copy()
        at = (s.text[part], column[part] - low)
        has[at], share[at] = 1, s.weight[part] / total[s.text[part]]
        covered += share @ has.T
    # No pair is more similar than the smaller of the two shares.
    a, b = np.nonzero(np.triu(np.minimum(covered, covered.T) >= threshold - 1e-4, 1))
    plain = total == size
    common = np.rint(covered[a, b] * size[a])
    similar = np.where(plain[a] & plain[b], common / (size[a] + size[b] - common), -1.0)
    begins = np.searchsorted(s.text, np.arange(texts + 1))
    open_pairs = np.flatnonzero(similar < 0)
    while True:
        x, y = spanning_links(texts, *(side[similar >= threshold - 1e-12] for side in (a, b)))
        group = np.arange(texts)
        group[x] = y
        open_pairs = open_pairs[group[a[open_pairs]] != group[b[open_pairs]]]
        if not len(open_pairs):
            return x, y
        # One pair for each text at a time: near copies are connected after the first.
        now = np.unique(b[open_pairs], return_index=True)[1]
        for i in open_pairs[now]:
            p, q = (slice(begins[t], begins[t + 1]) for t in (a[i], b[i]))
            similar[i] = probability_jaccard(s.key[p], s.weight[p], s.key[q], s.weight[q])
        open_pairs = np.delete(open_pairs, now)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, a 128-bit key of the document's words, their number, and the keys of its bands."""
    @tidy
    def sketch(batches):
        for batch in text_slices(batches, at_once=FEWER_CHARACTERS):
            texts = texts_of(batch)
            w = words_of(texts)
            ends = np.searchsorted(w.text, np.arange(len(texts)), side="right")
            begins = np.searchsorted(w.text, np.arange(len(texts)))
            registers = signatures(weighted_shingles(texts, size), len(texts)).reshape(len(texts), BANDS, ROWS)
            bands = joined_keys(np.arange(BANDS, dtype=np.uint64)[None] + np.zeros((len(texts), 1), np.uint64),
                                *(registers[:, :, r] for r in range(ROWS)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()),
                                             pa.array(bands.reshape(-1).view(np.int64)))
            keys = [hash_spans(k, begins, ends).view(np.int64) for k in (w.key, mixed(w.key, 7))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys[0]), pa.array(keys[1]), pa.array(ends - begins), lists],
                                             ["doc_id", "k1", "k2", "words", "bands"]).filter(pa.array(ends > begins))

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(sketch, "doc_id long, k1 long, k2 long, words long, bands array<long>")


def _links(docs: DataFrame, members: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links within each group of ``members(leader, doc_id, words)``, enough to connect all similar texts of it."""
    total, words = members.agg(F.count(F.lit(1)), F.coalesce(F.sum("words"), F.lit(0))).first()
    parts = max(1, total // (2 * BLOCK), words // WORDS)
    blocks = members.groupBy("leader").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("words") / WORDS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "leader").withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block != other")
    # Small groups share a task; each pair of blocks of a large group has one.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("leader"), F.lit(parts))).otherwise(
        F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other")))
    placed = placed.select("doc_id", "leader", "block", task.alias("task"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("leader"):
            ids, texts = group["doc_id"].to_numpy(), group["text"].tolist()
            x, y = connecting_pairs(weighted_shingles(texts, size), len(texts), threshold)
            found.append(pd.DataFrame({"a": ids[x], "b": ids[y]}))
        give_back_memory()
        return pd.concat(found)

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(_small(members.select("doc_id").distinct(), total), "doc_id", "left_semi")
    return texts.join(placed, "doc_id").groupBy("task").applyInPandas(compare, "a long, b long")


def _small(ids: DataFrame, rows: int) -> DataFrame:
    """Ids to be sent to every task if there are at most two million (16 MB); more are shuffled."""
    return F.broadcast(ids) if rows <= 2_000_000 else ids


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """``doc_id, class_id, group_id, kept`` for every row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest id of a document with the same words in the same order (case,
    punctuation and spacing aside), ``group_id`` the smallest id that links of at least ``threshold``
    lead to, and ``kept`` marks the document that stands for its group. Null, empty and wordless texts
    are alike to nothing, and so are rows with a null id: they are kept, with their own id. Texts
    shorter than a shingle are compared as a whole. Rows that share an id are one document and share
    its group. Other columns are not read.
    """
    sketches = written(_sketches(docs, size), "sketches")
    texts = sketches.groupBy("k1", "k2").agg(F.min("doc_id").alias("class_id"), F.first("words").alias("words"), F.first("bands").alias("bands"))
    texts = written(texts, "texts")
    buckets = texts.select(F.col("class_id").alias("doc_id"), "words", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(buckets.join(leaders, "band").select("leader", "doc_id", "words").distinct(), "candidates")
    groups = connected(_links(docs, members, size, threshold))
    classes = sketches.select("doc_id", "k1", "k2").join(texts.drop("bands", "words"), ["k1", "k2"]).groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"))
    found = classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("component", "class_id").alias("group_id"))
    own = F.col("doc_id")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        own, F.coalesce("class_id", own).alias("class_id"), F.coalesce("group_id", own).alias("group_id"),
        F.coalesce(F.col("group_id") == own, F.lit(True)).alias("kept"))
