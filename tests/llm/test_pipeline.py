import os
import random

from pyspark.sql import functions as F

from tests.llm.texts import documents
from usagebook.llm.tables import read

import corpus_pipeline


def test_stages_keep_and_drop_what_they_should(spark, tmp_path):
    r = random.Random(7)
    passage = " ".join(f"shared{i}" for i in range(60))
    clean = [" ".join(f"{r.choice('abcdefgh')}{r.choice('aeiou')}{r.randint(0, 999)}x" for _ in range(90)) for _ in range(60)]
    near = clean[5].replace(" ", "  ").upper() + " end"
    texts = clean + [None, "123 456", f"{clean[0]}\n{passage}", f"{clean[1]} more\n{passage}\ntail of it", near]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    folder, kept = str(tmp_path), read(spark, str(tmp_path), "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        left[name] = {x.doc_id: x.text for x in kept.collect()}
    assert set(left["language"]) == set(left["toxicity"]) == set(range(65)) - {60, 61}
    assert left["passages"][62] == passage and left["passages"][63] == "more\ntail of it"
    assert set(left["near duplicates"]) == set(range(64)) - {60, 61}
    assert {x.doc_id for x in corpus_pipeline.run(spark, folder).collect()} == set(left["near duplicates"])


def test_texts_stay_when_no_language_is_named(spark, tmp_path):
    docs = documents(spark, ["Some words.", "日本語", "12 34", None]).selectExpr("doc_id", "text", "string(null) as lang", "source", "n_chars")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {0, 1}


def test_texts_unlike_every_language_go_and_held_out_ones_stay(spark, tmp_path):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    # Made up: letters and numbers in turn, which is no language.
    other = documents(spark, ["a 1 2 3 4 5 6 " * 60], 1_000_000).withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.known_language(spark, docs.select(other.columns).union(other), str(tmp_path))
    want = docs.where(F.col("text").rlike(r"\p{L}"))
    assert {r.doc_id for r in left.select("doc_id").collect()} == {r.doc_id for r in want.select("doc_id").collect()}


def test_copies_with_blank_lines_leave_nothing(spark, tmp_path):
    text = "\n\n".join(" ".join(f"{part}{i}" for i in range(60)) for part in ("one", "two", "three"))
    texts = [text, text, f"\n\n{text}\n \n\u00a0\n", "\n"]
    left = corpus_pipeline.without_repeated_passages(spark, documents(spark, texts), str(tmp_path))
    assert {r.doc_id: r.text for r in left.collect()} == {0: text, 3: "\n"}


def test_one_row_stays_of_each_document(spark, tmp_path):
    docs = documents(spark, ["one two three four five six", "seven eight"])
    rows = docs.union(docs).union(docs.selectExpr("null", "concat(text, ' more')", "lang", "source", "n_chars")).union(
        docs.selectExpr("null", "concat(text, ' more')", "lang", "source", "n_chars"))
    left = corpus_pipeline.one_of_each_group(spark, rows, str(tmp_path)).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in left) == [
        (-1, "one two three four five six more"), (-1, "seven eight more"), (0, "one two three four five six"), (1, "seven eight")]


def test_texts_in_two_languages_stay(spark, tmp_path):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    some = {r.lang: r.text for r in docs.where("length(text) > 1500").select("lang", F.substring("text", 1, 1500).alias("text")).collect()}
    texts = [f"{some[a]}\n{some[b]}" for a in some for b in some if None not in (a, b) and a < b]
    mixed = documents(spark, texts, 1_000_000).withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.known_language(spark, docs.select(mixed.columns).union(mixed), str(tmp_path))
    assert left.where("doc_id >= 1000000").count() == len(texts) > 0


def test_no_documents_give_no_sequences(spark, tmp_path):
    documents(spark, ["x"]).where("false").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_runs_on_odd_tables(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0
