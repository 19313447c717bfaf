"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, does one thing to all of them and returns
the documents that stay; the last one returns where their tokens lie in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.functions.joins import broadcast_if_small
from usagebook.llm import language_id, line_dedup, near_duplicates, packing, toxicity
from usagebook.llm.jobs import tokenizer_file
from usagebook.llm.tables import prepare_text_session, read, written


# A text stays if, place by place, one language is on average more likely than all others together.
LEAST_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one or several languages; null texts, texts without any letter and texts unlike every known language go.

    If no document names its language there is nothing to compare with, and every text with a letter stays.
    """
    prepare_text_session(spark)
    network = language_id.learn(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language("text", network, docs)
    return docs.where((found["lang_pred"] != language_id.UNKNOWN) & (found["certainty"] >= LEAST_CERTAINTY))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely not toxic than toxic; null and empty texts stay, repeated rows fare alike."""
    prepare_text_session(spark)
    model = toxicity.learn(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity("text", model, docs) < 0.5)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    prepare_text_session(spark)
    cut = line_dedup.remove_repeated_passages(docs)
    changed = F.col("removed_lines") > 0
    left = cut.where(~changed | F.col("text").rlike(r"[^\s\p{Z}\x1c-\x1f\x85]"))
    return left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows that share an id are one document, of which the row with the least text stays. Rows without
    an id are one document if their texts are equal. Null, empty and wordless texts are like no other
    document.
    """
    prepare_text_session(spark)
    # Ids of documents aren't negative; made from their text, those of rows without one are.
    key = F.coalesce("doc_id", -1 - F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)))
    rows = docs.select(key.alias("key"), F.struct("text", *(c for c in docs.columns if c != "text")).alias("doc"))
    found = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"))
    # Most ids are neither dropped nor repeated, so few ids need to be sent to where the texts are.
    marked = written(found.groupBy(F.col("doc_id").alias("key")).agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
                     .where("not kept or rows > 1"), "marked")
    rows = rows.join(broadcast_if_small(marked), "key", "left").where("kept is null or kept")
    once = rows.where("rows is null").select("doc").union(rows.where("rows > 1").groupBy("key").agg(F.min("doc").alias("doc")).select("doc"))
    return once.select(*(F.col(f"doc.`{c}`") for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens; a null or empty text is its end token alone."""
    prepare_text_session(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("passages", without_repeated_passages),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
