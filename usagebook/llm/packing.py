"""Packing tokenised documents into sequences of fixed capacity.

Items longer than a third of the capacity fit at most twice into a sequence, so they are matched in
pairs first: each with the largest other one that still fits. Shorter items then go where they leave
the smallest gap. Items of one length are interchangeable, so the plan is made from the number of
items per length alone; it is as small for a billion items as for a thousand. The items then find
their places in it by their running number within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagebook.llm.pretokens import load_encoding, split_texts
from usagebook.llm.tables import FEWER_CHARACTERS, text_slices, texts_of, tidy, written
from usagebook.llm.word_tables import WordTable, common_words, encode_words, join_ids, specials, unknown_words

PLAN_SCHEMA = "length long, from_rank long, to_rank long, each long, first_sequence long, at long"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` items of each length, as rows of ``PLAN_SCHEMA``.

    A row places the items of its length with ranks ``from_rank`` to ``to_rank`` (exclusive) in
    consecutive sequences, ``each`` of them side by side from offset ``at`` on.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    placed: Counter[int] = Counter()
    open_sequences: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: first number, how many
    plan: list[tuple[int, ...]] = []
    used = 0

    def place(length: int, first: int, sequences: int, each: int, at: int) -> None:
        items = sequences * each
        plan.append((length, placed[length], placed[length] + items, each, first, at))
        placed[length] += items
        left[length] -= items

    def close(gap: int, first: int, sequences: int) -> None:
        if sequences:
            open_sequences[gap].append((first, sequences))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for a in large:
        partners = iter([b for b in large if b <= min(a, capacity - a)])
        while left[a]:
            b = next((b for b in partners if left[b] > (b == a)), None)
            if b is None:
                sequences = left[a]
                place(a, used, sequences, 1, 0)
                close(capacity - a, used, sequences)
            else:
                sequences = left[a] // 2 if a == b else min(left[a], left[b])
                place(a, used, sequences, 1, 0)
                place(b, used, sequences, 1, a)
                close(capacity - a - b, used, sequences)
            used += sequences
    for s in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[s]:
            gap = next((g for g in range(s, capacity) if open_sequences[g]), None)
            if gap is None:
                gap, (first, available) = capacity, (used, -(-left[s] // (capacity // s)))
                used += available
            else:
                first, available = open_sequences[gap].pop()
            each = min(gap // s, left[s])
            sequences = min(available, left[s] // each)
            place(s, first, sequences, each, capacity - gap)
            close(gap - s * each, first, sequences)
            close(gap, first + sequences, available - sequences)
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_token: int = 0,
                  keep_ids: bool = False) -> DataFrame:
    """Token ids of each document and ``end_token``, in pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``, ``ids``. Only longer
    documents are cut; then the first piece takes what is left over and the others are full. A null
    text is empty: its only token is ``end_token``. ``task`` and ``number`` count the pieces of one
    length within the task that made them.
    """
    encoding = load_encoding(tokenizer)
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, encoding))
    marks = specials(encoding)

    @tidy
    def pieces(batches):
        encoding = load_encoding(tokenizer)
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId()
        for batch in text_slices(batches, at_once=FEWER_CHARACTERS):
            texts = texts_of(batch)
            s = split_texts(texts, marks)
            row = common.value.find(s.key)
            words = unknown_words(s, row)[1]
            flat, sizes = join_ids(s, row, common.value, WordTable.of(words, encode_words(words, encoding)))
            ends = np.cumsum(np.bincount(s.text, weights=sizes, minlength=len(texts)).astype(np.int64))
            out = []
            for i, ids in enumerate(np.split(flat, ends[:-1])):
                ids = np.append(ids, np.uint32(end_token)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    out.append((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a],
                                ids[a:b].tolist() if keep_ids else None))
                    seen[b - a] += 1
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:7]), pa.array(columns[7], pa.list_(pa.int32()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, number long, ids array<int>")
    return cut if keep_ids else cut.drop("ids")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces(length, task, number, ...)``.

    Sequences are filled from offset 0 without gaps. Every row gets a place, repeated rows one each.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each length up to the capacity.
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(begins, ["task", "length"]).withColumn("rank", F.col("before") + F.col("number"))
    # The plan has a few rows per length, however many items there are.
    p, r = F.broadcast(plan).alias("p"), ranked.alias("r")
    placed = r.join(p, (F.col("r.length") == F.col("p.length")) & (F.col("rank") >= F.col("from_rank"))
                    & (F.col("rank") < F.col("to_rank")))
    nth = F.col("rank") - F.col("from_rank")
    kept = [F.col(f"r.{c}") for c in pieces.columns if c not in ("task", "number")]
    return placed.select(*kept, (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                         (F.col("at") + nth % F.col("each") * F.col("r.length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_token: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and place all documents: see ``cut_documents`` and ``place_pieces``."""
    return place_pieces(written(cut_documents(docs, tokenizer, capacity, end_token, keep_ids), "pieces"), capacity)
