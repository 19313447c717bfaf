"""Byte-level BPE encoding and decoding of whole documents.

Texts are kept in blocks of about a megabyte. Each block names the words that are not in a small
broadcast table of common ones; a shuffle brings all uses of a word together, where it is encoded
once, and its ids go back to the blocks. There every pre-token is replaced by its ids, by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.llm.pretokens import load_encoding, split_texts
from usagebook.llm.tables import larger, text_slices, texts_of
from usagebook.llm.word_tables import WordTable, common_words, join_ids, keys_of, unknown_words


# Words that are encoded before their ids are sent back, so that a block gets few, larger answers.
WORDS_AT_ONCE = 200_000


def _number(batch: pa.RecordBatch) -> int:
    """A block's number, made from its content: the same whenever and wherever the block is read."""
    seen = hashlib.blake2b(repr(batch.column("doc_id").to_pylist()).encode(), digest_size=8)
    for text in texts_of(batch):
        seen.update(text.encode())
        seen.update(b"\xff")
    return int.from_bytes(seen.digest(), "little", signed=True)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return zstandard.compress(sink.getvalue(), 6)


def _unpacked(data: bytes) -> pa.RecordBatch:
    table = pa.ipc.open_stream(zstandard.decompress(data)).read_all()
    return table.combine_chunks().to_batches()[0]


def encode_documents(docs: DataFrame, ranks: str,
                     result: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch] | None = None,
                     schema: str | None = None) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``, as the vocabulary's own encoder gives them.

    ``result`` may turn the ids of a block's documents into other columns, given by ``schema``, where
    they are made, so that long id lists need not be stored. A null text has no ids. Every row gives
    one row, also with repeated or null ids. Other columns are not read.
    """
    rows = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, load_encoding(ranks)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"block": [_number(batch)], "rows": [_packed(batch)]})

    def rare_words(batches):
        for batch in text_slices(batches):
            s = split_texts(texts_of(batch))
            _, words = unknown_words(s, common.value.find(s.key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), _number(batch))), pa.array(words, pa.string())], ["block", "word"])

    def encode_once(batches):
        encode, seen = load_encoding(ranks).encode_ordinary, {}
        for batch in larger(batches, WORDS_AT_ONCE):
            answers = []
            words = batch.column("word").to_pylist()
            for w in words:
                if w not in seen:
                    seen[w] = np.array(encode(w), np.uint32)
            block, keys = batch.column("block").to_numpy(), keys_of(words)
            order = np.argsort(block, kind="stable")
            # One row for each block: the keys of its words, how many ids they have, and the ids.
            for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
                ids = [seen[words[i]] for i in part.tolist()]
                answers.append((int(block[part[0]]), keys[part].tobytes(), np.array([len(x) for x in ids], np.uint32).tobytes(),
                                np.concatenate(ids).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*answers), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                ["block", "keys", "sizes", "ids"])

    def plain(batch, ids):
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x.tolist() for x in ids], pa.list_(pa.int32()))],
                                          ["doc_id", "ids"])

    def assemble(batches):
        for batch in batches:
            for data, answers in zip(batch.column("rows").to_pylist(), batch.column("answers").to_pylist()):
                block = _unpacked(data)
                texts = texts_of(block)
                s = split_texts(texts)
                keys, sizes, ids = (b"".join(a[c] for a in answers or []) for c in ("keys", "sizes", "ids"))
                rest = WordTable(np.frombuffer(keys, np.uint64), np.frombuffer(sizes, np.uint32).astype(np.int64),
                                 np.frombuffer(ids, np.uint32))
                flat, sizes = join_ids(s, common.value.find(s.key), common.value, rest)
                ends = np.cumsum(np.bincount(s.text, weights=sizes, minlength=len(texts)).astype(np.int64))
                yield (result or plain)(block, np.split(flat, ends[:-1]))

    encoded = (rows.mapInArrow(rare_words, "block long, word string").repartition("word")
               .mapInArrow(encode_once, "block long, keys binary, sizes binary, ids binary"))
    # A block is about a megabyte of text, which bounds its list of words.
    answers = encoded.groupBy("block").agg(F.collect_list(F.struct("keys", "sizes", "ids")).alias("answers"))
    return (rows.mapInArrow(blocks, "block long, rows binary").join(answers, "block", "left")
            .select("rows", "answers").mapInArrow(assemble, schema or f"doc_id {kind}, ids array<int>"))


def token_bytes(ranks: str) -> list[bytes]:
    """The bytes of each token id."""
    encoding = load_encoding(ranks)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the decimal ids joined by commas and of the decoded bytes, in lower-case hex.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(token_bytes(ranks))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def digests(batch: pa.RecordBatch, ids: list[np.ndarray]) -> pa.RecordBatch:
        table = pieces.value
        hexes = []
        for x in ids:
            listed = x.tolist()
            hexes.append((hashlib.sha256(",".join(map(str, listed)).encode()).hexdigest(),
                          hashlib.sha256(b"".join([table[i] for i in listed])).hexdigest()))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([h[0] for h in hexes], pa.string()),
             pa.array([h[1] for h in hexes], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_documents(docs, ranks, digests,
                            f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
