"""Training-data jobs over the text tables of one folder.

Each takes a Spark session and the folder and applies one operator, with its production
parameters, to the whole table. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless the caller gives another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.llm import (byte_pairs, embedding_duplicates, language_id, licences, line_dedup, manifest, near_duplicates,
                           nearest_vectors, packing, token_counts, toxicity, whitening, word_pairs)
from usagebook.llm.tables import read


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def encoding_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return byte_pairs.round_trip_digests(read(spark, folder, "documents"),
                                         tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding with its number of close ones (cosine 0.9 or more) and their group."""
    return embedding_duplicates.link_embeddings(read(spark, folder, "embeddings"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return licences.scan_licences(read(spark, folder, "documents"), licences.known_licences(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learned from the labels."""
    return toxicity.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from those of other documents."""
    return language_id.identify_languages(read(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products with other rows for every fiftieth embedding."""
    return nearest_vectors.search(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    return line_dedup.remove_repeated_passages(read(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in a manifest of the table, with every seventh one altered to see that its proof fails."""
    return manifest.verify_documents(read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest components of each embedding, whitened."""
    return whitening.whiten(read(spark, folder, "embeddings"))


def word_encoding_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's ids in the vocabulary of lower-case words, and of the text they decode to."""
    return word_pairs.round_trip_digests(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
