"""Token counts of whole documents without encoding the documents.

A tokenizer works on one pre-token at a time, so the count of a document is the sum over its
pre-tokens. Each distinct pre-token is counted once and the counts are joined to how often each
document has it. The most common pre-tokens ride along as a small broadcast table, which keeps
very frequent words out of the join; all others meet in a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.llm.pretokens import load_encoding, split_texts
from usagebook.llm.tables import text_slices, texts_of, written
from usagebook.llm.word_tables import common_words, per_text, specials


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    Counts equal those of the tokenizer's own library without added special tokens; special strings
    inside a text count as one token if the tokenizer file lists them. A null text is empty and has
    0 bytes and 0 tokens. Every row gives one row, also with repeated or null ids. Other columns are
    not read.
    """
    spark = docs.sparkSession
    encoding = load_encoding(tokenizer)
    known = spark.sparkContext.broadcast(common_words(docs, encoding))
    marks = specials(encoding)

    def frequencies(batches):
        for batch in text_slices(batches):
            texts = texts_of(batch)
            s = split_texts(texts, marks)
            row = known.value.find(s.key)
            counted = per_text(np.where(row < 0, 0, known.value.sizes[row]), s, len(texts))
            # How often each text has each of its other words.
            at = np.flatnonzero(row < 0)
            at = at[np.lexsort((s.key[at], s.text[at]))]
            fresh = np.ones(len(at), bool)
            fresh[1:] = (s.key[at][1:] != s.key[at][:-1]) | (s.text[at][1:] != s.text[at][:-1])
            first = np.flatnonzero(fresh)
            words = pa.StructArray.from_arrays(
                [pa.array([s.piece(i) for i in at[first].tolist()], pa.string()),
                 pa.array(np.diff(np.append(first, len(at))), pa.int64())], ["word", "times"])
            offsets = np.searchsorted(s.text[at[first]], np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counted),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words)],
                ["doc_id", "n_bytes", "counted", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    split = docs.select("doc_id", "text").mapInArrow(
        frequencies, f"doc_id {kind}, n_bytes long, counted long, words array<struct<word:string,times:long>>")
    split = written(split.withColumn("row", F.monotonically_increasing_id()), "pretokens")

    @F.pandas_udf("long")
    def pieces(words: pd.Series) -> pd.Series:
        encode = load_encoding(tokenizer).encode_ordinary
        return words.map(lambda w: len(encode(w)))

    uses = split.select("row", F.explode("words").alias("w")).select("row", "w.word", "w.times")
    counts = uses.select("word").distinct().withColumn("pieces", pieces("word"))
    rest = uses.join(counts, "word").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    total = F.col("counted") + F.coalesce("rest", F.lit(0))
    return split.drop("words").join(rest, "row", "left").select(
        "doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
