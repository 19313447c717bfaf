"""Byte-pair encoding and decoding with a vocabulary of words that end in a mark.

A text is normalised (composed, in lower case) and cut into words; white space goes. Each task encodes
the distinct words of about a megabyte of text at once. Words of equal length lie below each other in
one array of parts, beside an array of the ranks at which neighbouring parts would merge. Again and
again every word merges at its lowest rank: one boundary goes, and only the two ranks beside the new
part are looked up anew. Texts never leave their task, so there is no shuffle that one source or one
very common word could burden.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from usagebook.llm.pretokens import byte_of_symbol
from usagebook.llm.tables import CHARACTERS_AT_ONCE, text_slices, texts_of

# What counts as a word in normalised text.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Longer words, in bytes, merge all places of a pair at once.
SHORT_WORD = 64
# A task forgets the words it has encoded when it knows more than these.
WORDS_KEPT = 200_000
_NEVER = np.iinfo(np.int32).max


class WordVocabulary:
    """The merges and tokens of a tokenizer file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        self.path = path
        model, ends = stored["model"], stored["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in (ids | self.special).items():
            self.tokens[i] = token
        self.byte_of = byte_of_symbol()
        self.inner, self.last = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for symbol, byte in self.byte_of.items():
            self.inner[byte], self.last[byte] = ids[symbol], ids[symbol + ends]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([ids[p[side]] for p in pairs], np.int64) for side in (0, 1))
        self.made = np.array([ids[a + b] for a, b in pairs], np.int32)
        # Each token is made by one merge, after its parts: so the order of equal merges can't matter.
        rank_of = np.full(len(self.tokens), -1)
        rank_of[self.made] = np.arange(len(pairs))
        if len(np.unique(self.made)) < len(pairs) or (np.maximum(rank_of[left], rank_of[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a token of this vocabulary can be made in several ways")
        key = left << 32 | right
        self.ranks = np.argsort(key).astype(np.int32)
        self.pairs = key[self.ranks]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges, or one that never comes."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NEVER)


@functools.cache
def load_vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


@functools.cache
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _stretches(text: str, at_once: int) -> Iterator[str]:
    """The text in parts of at least ``at_once`` characters that end before white space."""
    begin = 0
    while len(text) - begin > at_once:
        gap = regex.compile(r"\s").search(text, begin + at_once)
        if gap is None:
            break
        yield text[begin:gap.start()]
        begin = gap.start()
    yield text[begin:]


def words_of_text(text: str, vocabulary: WordVocabulary) -> list[str]:
    """The words of a text without special strings."""
    if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
        # Characters that Python's Unicode tables don't know, while the tokenizer's may.
        library, byte_of = _library(vocabulary.path), vocabulary.byte_of
        pieces = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
        return [bytes(byte_of[c] for c in piece).decode() for piece, _ in pieces]
    # The small sigma has one form here, also at the end of a word.
    return WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def merge_short(parts: np.ndarray, vocabulary: WordVocabulary) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merge words of one length, one in each row: the rows that end with equally many parts, and these parts."""
    done, row = [], np.arange(len(parts))
    ranks = vocabulary.rank(parts[:, :-1], parts[:, 1:])
    while parts.shape[1] > 1 and len(row):
        at = ranks.argmin(1)
        best = ranks[np.arange(len(row)), at]
        ended = best == _NEVER
        if ended.any():
            done.append((row[ended], parts[ended]))
            row, parts, ranks, at, best = (x[~ended] for x in (row, parts, ranks, at, best))
        n, width = parts.shape
        each = np.arange(n)
        parts[each, at] = vocabulary.made[best]
        keep = np.ones((n, width), bool)
        keep[each, at + 1] = False
        parts = parts[keep].reshape(n, width - 1)
        keep = np.ones((n, width - 1), bool)
        keep[each, at] = False
        ranks = ranks[keep].reshape(n, width - 2)
        before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
        ranks[before, at[before] - 1] = vocabulary.rank(parts[before, at[before] - 1], parts[before, at[before]])
        ranks[after, at[after]] = vocabulary.rank(parts[after, at[after]], parts[after, at[after] + 1])
    return [*done, (row, parts)]


def merge_long(parts: np.ndarray, vocabulary: WordVocabulary) -> np.ndarray:
    """Merge one long word, each pair in all its places at once, from the left where they overlap."""
    ranks = vocabulary.rank(parts[:-1], parts[1:])
    while len(ranks) and (best := ranks.min()) != _NEVER:
        at = np.flatnonzero(ranks == best)
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # places in a row overlap; every second one merges
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        parts[at] = vocabulary.made[best]
        parts, ranks = np.delete(parts, at + 1), np.delete(ranks, at)
        at -= np.arange(len(at))
        beside = np.concatenate([at[at > 0] - 1, at[at < len(ranks)]])
        ranks[beside] = vocabulary.rank(parts[beside], parts[beside + 1])
    return parts


def encode_words(words: list[str], vocabulary: WordVocabulary) -> list[np.ndarray]:
    """The token ids of each word."""
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    data = [w.encode() for w in words]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
        codes = np.frombuffer(b"".join([data[i] for i in same.tolist()]), np.uint8).reshape(len(same), -1)
        parts = vocabulary.inner[codes]
        parts[:, -1] = vocabulary.last[codes[:, -1]]
        if parts.shape[1] > SHORT_WORD:
            for i, word in zip(same.tolist(), parts):
                out[i] = merge_long(word, vocabulary)
            continue
        for row, ids in merge_short(parts, vocabulary):
            for i, word in zip(same[row].tolist(), ids):
                out[i] = word
    return out


class WordEncoder:
    """Encodes texts and remembers the words it has met, up to a bound."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        # Special strings are never words, so they can stand among them.
        special = self.vocabulary.special
        self.row = {s: i for i, s in enumerate(special)}
        self.ids = np.array(list(special.values()), np.int32)
        self.begins, self.sizes = np.arange(len(special)), np.ones(len(special), np.int64)

    def _words(self, text: str) -> Iterator[list[str]]:
        cut = self.vocabulary.cut
        for k, part in enumerate(cut.split(text) if cut else [text]):
            if k % 2:
                yield [part]
            else:
                for stretch in _stretches(part, CHARACTERS_AT_ONCE):
                    yield words_of_text(stretch, self.vocabulary)

    def _learn(self, words: list[str]) -> None:
        if len(self.row) > WORDS_KEPT:
            self._forget()
        fresh = [w for w in set(words) if w not in self.row]
        if not fresh:
            return
        ids = encode_words(fresh, self.vocabulary)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.row.update(zip(fresh, range(len(self.row), len(self.row) + len(fresh))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, *ids])

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in order, and where each word's ids end."""
        self._learn(words)
        row = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[row]
        ends = np.cumsum(sizes)
        source = np.repeat(self.begins[row] - (ends - sizes), sizes)
        return self.ids[source + np.arange(len(source))], ends

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; special strings in a text are special tokens, as the tokenizer's library reads them."""
        if len(texts) == 1:  # perhaps a very long one
            return [np.concatenate([np.zeros(0, np.int32), *(self._look_up(words)[0] for words in self._words(texts[0]))])]
        words: list[str] = []
        ends = []
        for text in texts:
            for some in self._words(text):
                words += some
            ends.append(len(words))
        ids, after = self._look_up(words)
        return np.split(ids, np.append(0, after)[ends[:-1]])


def decoded_parts(ids: np.ndarray, vocabulary: WordVocabulary, at_once: int = 1 << 18) -> Iterator[str]:
    """The decoded text in parts: tokens joined by blanks, each word's last one with its mark."""
    for begin in range(0, len(ids), at_once):
        yield (" " if begin else "") + " ".join([vocabulary.tokens[i] for i in ids[begin:begin + at_once].tolist()])


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``, by the vocabulary file's merges.

    A null text has no ids, as an empty one. Every row gives one row, also with repeated or null ids.
    Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        encoder = WordEncoder(load_vocabulary(vocabulary))
        for batch in text_slices(batches):
            ids = encoder.encode(texts_of(batch))
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))],
                ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, text`` for every row of ``encoded(doc_id, ids)``; null ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        v = load_vocabulary(vocabulary)
        for batch in batches:
            texts = ["".join(decoded_parts(np.array(ids or [], np.int64), v)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the ids as little-endian unsigned 32-bit integers and of the decoded text in
    UTF-8, in lower-case hex. Ids and texts are digested where they are made and never stored. Rows
    are treated as by ``encode_documents``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def digests(batches):
        v = load_vocabulary(vocabulary)
        encoder = WordEncoder(v)
        for batch in text_slices(batches):
            counts, hexes = [], []
            for ids in encoder.encode(texts_of(batch)):
                text = hashlib.sha256()
                for part in decoded_parts(ids, v):
                    text.update(part.encode())
                counts.append(len(ids))
                hexes.append((hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), text.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array([h[0] for h in hexes], pa.string()),
                 pa.array([h[1] for h in hexes], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
