"""Tables of pre-tokens and their token ids, looked up for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.llm.pretokens import Split, hash_spans, special_mark, split_texts
from usagebook.llm.tables import drawn, text_slices, texts_of

# Common pre-tokens are taken from this many documents and characters of each. The bound decides only
# which words take the short way: every other word of the corpus goes through the shuffle.
SAMPLED_DOCUMENTS = 10_000
SAMPLED_CHARACTERS = 5_000
_SLOT_BITS = 21


def keys_of(words: list[str]) -> np.ndarray:
    """The 64-bit key of each pre-token, as in a ``Split``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return hash_spans(codes, ends - lengths, ends)


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each list has, and all ids in order."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return sizes, np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))


class WordTable:
    """Token ids of a set of pre-tokens, found by the pre-tokens' 64-bit keys."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray):
        order = np.argsort(keys)
        self.ids = ids
        self.keys, self.sizes, self.begins = keys[order], sizes[order], (np.cumsum(sizes) - sizes)[order]
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32) if len(keys) > 10_000 else None
        if self.slots is not None:
            self.slots[self.keys >> np.uint64(64 - _SLOT_BITS)] = np.arange(len(keys))

    @classmethod
    def of(cls, words: list[str], ids: list[list[int]]) -> WordTable:
        return cls(keys_of(words), *flat(ids))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where it is unknown."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        if self.slots is None:
            return self._search(keys)
        row = self.slots[keys >> np.uint64(64 - _SLOT_BITS)].astype(np.int64)
        missed = np.flatnonzero(self.keys[row] != keys)  # unknown, or in a slot that another key has taken
        row[missed] = self._search(keys[missed])
        return row

    def _search(self, keys: np.ndarray) -> np.ndarray:
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[row] == keys, row, -1)


def encode_words(words: Iterable[str], encoding: tiktoken.Encoding) -> list[list[int]]:
    return [encoding.encode_ordinary(w) for w in words]


def specials(encoding: tiktoken.Encoding) -> tuple[str, ...]:
    return tuple(sorted(encoding.special_tokens_set))


def common_words(docs: DataFrame, encoding: tiktoken.Encoding, text: str = "text") -> WordTable:
    """The pre-tokens of a bounded, evenly spread sample of documents, with their ids."""
    some = drawn(docs, SAMPLED_DOCUMENTS, "doc_id").select(F.substring(text, 1, SAMPLED_CHARACTERS).alias("text"))
    marks = specials(encoding)
    seen = keys_of([special_mark(i) for i in range(len(marks))])
    parts = [(seen, *flat([[encoding.encode_single_token(s)] for s in marks]))]
    for batch in text_slices(some.toArrow().to_batches()):
        s = split_texts(texts_of(batch))
        fresh, at = np.unique(s.key, return_index=True)
        new = ~np.isin(fresh, seen)
        seen = np.concatenate([seen, fresh[new]])
        parts.append((fresh[new], *flat(encode_words([s.piece(i) for i in at[new].tolist()], encoding))))
    return WordTable(*(np.concatenate(column) for column in zip(*parts)))


def unknown_words(split: Split, row: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Where unknown pieces occur first, and the pieces."""
    at = np.flatnonzero(row < 0)
    at = at[np.unique(split.key[at], return_index=True)[1]]
    return at, [split.piece(i) for i in at.tolist()]


def join_ids(split: Split, row: np.ndarray, common: WordTable, rest: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a split in order, and how many each piece has. ``rest`` knows what ``common`` doesn't."""
    sizes, begins = common.sizes[row], common.begins[row]
    missing = np.flatnonzero(row < 0)
    if len(missing):
        other = rest.find(split.key[missing])
        if (other < 0).any():
            raise ValueError("a pre-token has no ids")
        sizes[missing], begins[missing] = rest.sizes[other], rest.begins[other] + len(common.ids)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(begins - (ends - sizes), sizes) + np.arange(total)
    return np.concatenate([common.ids, rest.ids])[source], sizes


def per_text(values: np.ndarray, split: Split, texts: int) -> np.ndarray:
    """Sums of a value of each piece over the pieces of each text."""
    return np.bincount(split.text, weights=values, minlength=texts).astype(np.int64)
