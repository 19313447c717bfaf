"""Splitting texts into the pieces ("pre-tokens") that a byte-pair encoder handles one by one.

Whole batches of texts are split at once with numpy: every character gets a class and a piece
starts where the classes say so. The result is the same as matching ``SPLIT_PATTERN`` again and
again, at several times the speed of a regular expression.
"""

from __future__ import annotations

import base64
import functools
import json
from dataclasses import dataclass

import numpy as np
import regex
import tiktoken

# The split pattern of the public byte-level vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

OTHER, LETTER, DIGIT, SPACE = range(4)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point: letter, digit, white space or other."""
    out = np.zeros(0x110000, np.uint8)
    codes = np.arange(0x110000, dtype="<u4")
    everything = codes[(codes < 0xD800) | (codes >= 0xE000)].tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, everything):
            low, high = ord(everything[m.start()]), ord(everything[m.end() - 1])
            out[low:high + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


# Powers for so many characters are kept by a worker; longer texts get theirs anew.
POWERS_KEPT = 1 << 19


@functools.cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(POWERS_KEPT)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.cumprod(np.full(size, _BASE)), np.cumprod(np.full(size, _INVERSE)))


def _powers_for(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for at least ``size`` characters."""
    return _kept_powers() if size <= POWERS_KEPT else _powers(size)


@dataclass
class Split:
    """The pieces of a batch of texts: piece ``i`` is ``joined[start[i]:end[i]]`` of text ``text[i]``."""

    joined: str
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray  # 64-bit hash of each piece

    def piece(self, i: int) -> str:
        return self.joined[self.start[i]:self.end[i]]


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``codes[start:end]``, from one running sum over all codes."""
    if not len(codes):
        return np.zeros(len(start), np.uint64)
    power, inverse = _powers_for(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[:len(codes)], out=sums[1:])
    h = (sums[end] - sums[start]) * inverse[np.minimum(start, len(codes) - 1)]
    h ^= h >> np.uint64(31)
    h *= _MIX
    return h ^ (h >> np.uint64(29))


# Stands for the i-th special token while a text is split; valid texts hold no such characters.
def special_mark(i: int) -> str:
    return chr(0xD800 + i)


def _cut_at_special(texts: list[str], special: tuple[str, ...]) -> tuple[list[str], np.ndarray]:
    """The parts between special strings, each special string as its mark, and each part's text."""
    cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
    parts, owner = [], []
    for i, text in enumerate(texts):
        for k, part in enumerate(cut.split(text)):
            parts.append(special_mark(special.index(part)) if k % 2 else part)
            owner.append(i)
    return parts, np.array(owner)


def split_texts(texts: list[str], special: tuple[str, ...] = ()) -> Split:
    """Split each text as ``regex.findall(SPLIT_PATTERN, text)`` would.

    Strings listed in ``special`` end the text before them and are pieces of their own, given as
    ``special_mark`` characters.
    """
    joined = "".join(texts)
    if any(s in joined for s in special):
        parts, owner = _cut_at_special(texts, special)
        out = split_texts(parts)
        out.text = owner[out.text]
        return out
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    if not n:
        none = np.zeros(0, np.int64)
        return Split(joined, none, none, none, none.astype(np.uint64))
    first = np.zeros(n + 1, bool)
    first[begins] = True  # empty texts share the start of the next one
    first[n] = True
    kind = character_classes()[codes]
    space = kind == SPACE
    begin = first[:n].copy()
    begin[1:] |= kind[1:] != kind[:-1]
    # White space before a word: its last character stands apart, and joins the word if it is a blank.
    begin[:-1] |= space[:-1] & ~space[1:] & ~first[1:n]
    begin[1:] &= first[1:n] | space[1:] | (codes[:-1] != 32)
    _cut_contractions(codes, first, begin)
    start = np.flatnonzero(begin)
    end = np.append(start[1:], n)
    filled = np.flatnonzero(lengths)
    text = filled[np.searchsorted(begins[filled], start, side="right") - 1]
    return Split(joined, start, end, text, hash_spans(codes, start, end))


def _cut_contractions(codes: np.ndarray, first: np.ndarray, begin: np.ndarray) -> None:
    """'s, 't, 'm, 'd, 're, 've and 'll at the start of a piece are pieces of their own."""
    n = len(codes)
    at = np.flatnonzero(begin & (codes == ord("'")))
    at = at[~first[at + 1]]
    one = codes[at + 1]
    two = np.where(first[np.minimum(at + 2, n)], 0, codes[np.minimum(at + 2, n - 1)])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    begin[at[short | long] + 1] = False
    after = np.concatenate([at[short] + 2, at[long] + 3])
    begin[after[after < n]] = True


def byte_of_symbol() -> dict[str, int]:
    """The bytes that the printable symbols of a byte-level vocabulary file stand for."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level encoder from a ``.tiktoken`` rank file or a ``.json`` tokenizer file.

    The special tokens of a ``.json`` file stay known to the encoder, so that their strings inside
    a text can be read as special tokens, as the tokenizer's own library does by default.
    """
    special: dict[str, int] = {}
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        symbols = byte_of_symbol()
        ranks = {bytes(symbols[c] for c in piece): i for piece, i in stored["model"]["vocab"].items()
                 if piece not in special}
    else:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
