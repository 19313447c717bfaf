"""Removing passages that occur in an earlier document or earlier in the same one.

A passage is a run of words, wherever it begins and ends in its lines. Every window of as many words
as a passage has at least is compared with all others, so each match reaches as far as the words agree.
Winnowing keeps that small: a window's anchor is the least key among the shorter windows inside it, equal
windows have equal anchors, and only windows whose anchor recurs are looked at further. Neighbouring
windows with one anchor form a stretch. A stretch that recurs as a whole is settled at once; single
windows are compared only between the first occurrences of different stretches with the same anchor.
Small filters of keys, which may let too much through but never too little, keep the rest out of the shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.llm.pretokens import hash_spans
from usagebook.llm.tables import FEWER_CHARACTERS, text_slices, texts_of, tidy, written
from usagebook.llm.words import mixed

_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
_WORD = re.compile(r"\S+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# A filter has about this many bits for each key, up to a fixed size; past that it lets more through.
BITS_EACH, MOST_BITS = 32, 1 << 28


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def sliding(f: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``f`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = f(x[:-step], x[step:])
        done += step
    return x


@dataclass
class Windows:
    """All windows within one text each, for a slice of texts."""

    at: np.ndarray  # its first word, counted in the slice
    text: np.ndarray  # its text
    first: np.ndarray  # its first word, counted in the text
    anchor: np.ndarray
    begin: np.ndarray  # the first window of each stretch
    count: np.ndarray  # and how many it has
    places: np.ndarray  # the anchor at each place of the slice that has one
    sums: np.ndarray
    inverse: np.ndarray

    def runs(self, least: int) -> np.ndarray:
        """A key of all words of each stretch."""
        words = self.count + least - 1
        return mixed(span_keys(self.sums, self.inverse, self.at[self.begin], words) + words.astype(np.uint64))


def span_keys(sums: np.ndarray, inverse: np.ndarray, at: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """A key of the ``words`` words from ``at`` on."""
    return mixed((sums[at + words] - sums[at]) * inverse[at])


def windows_of(texts: list[str], least: int) -> Windows | None:
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(codes) + 1, bool)
    inside[1:] = ~_SPACE[np.minimum(codes, len(_SPACE) - 1)]
    start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if len(start) < least:
        return None
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    sums = np.zeros(len(start) + 1, np.uint64)
    np.cumsum(hash_spans(codes, start, end) * powers(_BASE, len(start)), out=sums[1:])
    inverse = powers(_INVERSE, len(start))
    short = (least + 1) // 2
    inner = span_keys(sums, inverse, np.arange(len(start) - short + 1), short)
    width = least - short + 1
    anchor = sliding(np.minimum, inner, width)
    whole = owner[:len(anchor)] == owner[least - 1:]
    # A place is an anchor's if its key is the least in some window around it.
    edge = np.zeros(width - 1, np.uint64)
    highest = sliding(np.maximum, np.concatenate([edge, np.where(whole, anchor, np.uint64(0)), edge]), width)
    at = np.flatnonzero(whole)
    text, anchor = owner[at], anchor[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    return Windows(at, text, at - np.searchsorted(owner, text), anchor, begin, np.diff(np.append(begin, len(at))),
                   inner[highest == inner], sums, inverse)


def filter_of(keys: DataFrame) -> np.ndarray:
    """A bit for each remainder of the values in the only column, ``key``."""
    bits = min(MOST_BITS, 1 << max(15, (BITS_EACH * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    parts = keys.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).toArrow()
    out = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, data in zip(parts["part"].to_pylist(), parts["bits"]):
        out[part] = np.frombuffer(data.as_buffer(), np.uint8)
    return out.reshape(-1)


def passes(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.view(np.int64) & (8 * len(known) - 1)
    return (known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def recurring_anchors(docs: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the anchors that occur more than once, and of those among them with different stretches."""
    @tidy
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at_once=FEWER_CHARACTERS):
            w = windows_of(texts_of(batch), least)
            if w is None:
                continue
            anchors = w.anchor[w.begin]
            # A stretch with several places repeats words of its own; it counts as different from itself.
            keys, places = np.unique(w.places, return_counts=True)
            own = keys[places > np.unique(anchors, return_counts=True)[1]]
            runs = np.concatenate([w.runs(least), np.zeros(len(own), np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([anchors, own]).view(np.int64)), pa.array(runs.view(np.int64))],
                                             ["key", "run"])

    found = written(docs.select("text").mapInArrow(select, "key long, run long").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("run").alias("low"), F.max("run").alias("high")).where("n > 1").select(
        "key", (F.col("low") < F.col("high")).alias("differ")), "anchors")
    return filter_of(found.select("key")), filter_of(found.where("differ").select("key"))


def stretches(docs: DataFrame, least: int) -> DataFrame:
    """``id, text_key, first, last, run, windows``: the stretches whose anchor may recur.

    ``first`` and ``last`` are words, ``run`` is a key of all words between them, and ``windows`` has a
    key for each window if another stretch may have some of them.
    """
    sent = docs.sparkSession.sparkContext.broadcast(recurring_anchors(docs, least))

    @tidy
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recur, differ = sent.value
        for batch in text_slices(batches, at_once=FEWER_CHARACTERS):
            w = windows_of(texts_of(batch), least)
            if w is None:
                continue
            kept = passes(recur, w.anchor[w.begin])
            begin, count, runs = w.begin[kept], w.count[kept], w.runs(least)[kept]
            single = passes(differ, w.anchor[begin])
            inside = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            windows = span_keys(w.sums, w.inverse, w.at[inside[np.repeat(single, count)]], least)
            offsets = np.concatenate([[0], np.cumsum(np.where(single, count, 0))]).astype(np.int32)
            numbers, first = pa.array(w.text[begin]), w.first[begin]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(numbers), batch.column("text_key").take(numbers), pa.array(first.astype(np.int32)),
                 pa.array((first + count + least - 2).astype(np.int32)), pa.array(runs.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows.view(np.int64)))],
                ["id", "text_key", "first", "last", "run", "windows"])

    return written(docs.select("id", "text_key", "text").mapInArrow(
        select, "id long, text_key long, first int, last int, run long, windows array<long>"), "stretches")


def later_copies(runs: DataFrame, earliest: DataFrame, least: int) -> DataFrame:
    """``id, text_key, first, last`` of the ``runs`` that are not the earliest with their key ``run``."""
    later = runs.join(earliest.where("n > 1").select("run", "e"), "run").where(
        F.struct("id", "text_key", "first") > F.struct("e.id", "e.text_key", "e.first"))
    # Where a run overlaps its own first occurrence, the first words of that one stay.
    same = (F.col("id") == F.col("e.id")) & (F.col("text_key") == F.col("e.text_key"))
    begin = F.when(same, F.greatest(F.col("first"), F.col("e.first") + least)).otherwise(F.col("first"))
    return later.select("id", "text_key", begin.alias("first"), "last").where("first <= last")


def repeated_words(docs: DataFrame, least: int) -> DataFrame:
    """``id, text_key, removed``: the ranges of words that repeat an earlier passage, per document."""
    found = stretches(docs, least)
    firsts = found.groupBy("run").agg(F.min(F.struct("id", "text_key", "first", "windows")).alias("e"), F.count(F.lit(1)).alias("n"))
    whole = later_copies(found.select("id", "text_key", "first", "last", "run"), firsts, least)
    single = firsts.select("e.*").select("id", "text_key", "first", F.posexplode("windows").alias("i", "run")).select(
        "id", "text_key", (F.col("first") + F.col("i")).alias("first"), (F.col("first") + F.col("i") + least - 1).alias("last"), "run")
    earliest = single.groupBy("run").agg(F.min(F.struct("id", "text_key", "first")).alias("e"), F.count(F.lit(1)).alias("n"))
    return whole.union(later_copies(single, earliest, least)).groupBy("id", "text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("removed"))


def without_words(text: str, ranges: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without some ranges of words, and how many lines lost words.

    Lines left without any word go as well; what is left of a line stays a line.
    """
    text = f"\n{text}\n"
    words = [m.span() for m in _WORD.finditer(text)]
    merged: list[list[int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    pieces, at, lines, end = [], 0, 0, 0
    for first, last in merged:
        start, before = words[first][0], words[first - 1][1] if first else 0
        lines += "\n" in text[end:start]
        end, after = words[last][1], words[last + 1][0] if last + 1 < len(words) else len(text)
        lines += text.count("\n", start, end)
        opens, closes = text.rfind("\n", before, start), text.find("\n", end, after)
        if opens < 0 and closes < 0 and "\n" in text[start:end]:
            left, right = text.index("\n", start), after
            pieces.append(text[at:before])
            at, left = left, left + 1
        elif closes < 0:
            left, right = start, after
        else:
            left, right = before if opens < 0 else opens, end if opens < 0 else closes
        pieces.append(text[at:left])
        at = right
    return ("".join(pieces) + text[at:])[1:-1], lines


def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Texts without the words in ``ranges``, which holds first and last words in turn; nulls stay null."""
    rows = [(None, 0) if r is None else without_words(t, list(zip(r[::2], r[1::2]))) for t, r in zip(texts, ranges)]
    return pd.DataFrame(rows, columns=["text", "lines"])


def remove_repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """``docs`` with later copies of passages cut out of ``text``, and ``removed_lines``, how many lines lost words.

    A passage is a run of at least ``least`` words, split at white space; line ends and other white space
    don't matter. Its copy in the document with the smallest id stays, and there the first one.
    Null and empty texts, and shorter ones, stay as they are. Rows with a null id count as the
    earliest. Rows equal in id and text are one document: each gets the same result. All other
    columns are kept, whatever their names, save one named ``removed_lines``.
    """
    kept = [c for c in docs.columns if c != "removed_lines"]
    # The row travels in one column, so that its names cannot clash with those used here.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.xxhash64("text").alias("text_key"), "text", F.struct(*(F.col(f"`{c}`") for c in kept if c != "text")).alias("doc"))
    removed = written(repeated_words(rows.drop("doc"), least).select(
        "id", "text_key", F.flatten(F.transform("removed", lambda r: F.array(r["first"], r["last"]))).alias("removed")), "removed")
    key = F.xxhash64("id", "text_key")
    sent = docs.sparkSession.sparkContext.broadcast(filter_of(removed.select(key.alias("key"))))

    def may_change(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(sent.value, keys.to_numpy()))

    rows = rows.withColumn("maybe", F.pandas_udf(may_change, "boolean")(key))
    changed = F.col("removed").isNotNull()
    # Only texts that may change are shuffled, and only those that do are sent to Python.
    some = rows.where("maybe").join(removed.hint("shuffle_hash"), ["id", "text_key"], "left").select(
        "doc", "text", changed.alias("changed"), F.pandas_udf(cut, "text string, lines int")(
            F.when(changed, F.col("text")), F.col("removed")).alias("cut"))
    text = F.when(F.col("changed"), F.col("cut.text")).otherwise(F.col("text"))
    out = rows.where("not maybe").select("doc", "text", F.lit(0).alias("lines")).union(
        some.select("doc", text.alias("text"), "cut.lines"))
    return out.select(*((F.col("text") if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in kept),
                      F.col("lines").alias("removed_lines"))
