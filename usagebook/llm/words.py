"""Words and word shingles of whole batches of texts as 64-bit keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from usagebook.llm.pretokens import DIGIT, LETTER, character_classes, hash_spans

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0x94D049BB133111EB)


@dataclass
class Words:
    """Key and text number of every word, in order; a word is a run of letters and digits in lower case."""

    key: np.ndarray
    text: np.ndarray


def words_of(texts: list[str]) -> Words:
    lower = [t.lower() for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lower), np.int64, len(lower))
    n = len(codes)
    kind = character_classes()[codes]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = (kind == LETTER) | (kind == DIGIT)
    ends_of_texts = np.cumsum(lengths)
    cut = np.zeros(n + 1, bool)
    cut[ends_of_texts] = True
    cut[0] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(hash_spans(codes, start, end), np.searchsorted(ends_of_texts, start, side="right"))


def mixed(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Independent-looking 64-bit values from keys."""
    h = keys + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * _MIX
    return h ^ (h >> np.uint64(31))


def joined_keys(*parts: np.ndarray) -> np.ndarray:
    """One key for several keys in order."""
    h = parts[0]
    for p in parts[1:]:
        h = mixed(h) * _STEP + p
    return mixed(h)


def shingles_of(words: Words, texts: int, size: int = 5) -> Words:
    """Keys of all runs of ``size`` words. A text with fewer words has one shingle of them all."""
    n = len(words.key)
    whole = np.flatnonzero(words.text[size - 1:] == words.text[:n - size + 1]) if n >= size else np.zeros(0, np.int64)
    keys = joined_keys(*(words.key[whole + k] for k in range(size)))
    count = np.bincount(words.text, minlength=texts)
    begins = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < size))
    few = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        few[has] = joined_keys(few[has], words.key[begins[short[has]] + k])
    text = np.concatenate([words.text[whole], short])
    order = np.argsort(text, kind="stable")
    return Words(np.concatenate([keys, few])[order], text[order])
