import os
import random
import zlib

import numpy as np

from tests.llm.texts import DOCUMENTS, odd_documents
from usagebook.llm import language_id, toxicity
from usagebook.llm.tables import read

LABELS = "doc_id long, quality int, toxic int"


def held(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    want = {r.doc_id: r.lang for r in read(spark, folder, "documents").select("doc_id", "lang").collect()}
    got = language_id.identify_languages(read(spark, folder, "documents")).collect()
    assert len(got) == len(want) and all(r.held_out == held(r.doc_id) and 0 <= r.score <= 1 for r in got)
    assert np.mean([r.lang_pred == want[r.doc_id] for r in got if r.held_out]) > 0.95


def test_pooling_equals_plain_convolution():
    random = np.random.default_rng(0)
    filters = [random.normal(size=(w, 256, language_id.FILTERS)).astype(np.float32) for w in language_id.WIDTHS]
    net = language_id.Network(["a"], filters, np.zeros((24, 1)), np.zeros(1))
    rows = random.integers(0, 256, (3, language_id.WINDOW)).astype(np.uint8)
    want = np.concatenate([sum(f[k][rows[:, k:language_id.WINDOW - len(f) + 1 + k]] for k in range(len(f))).max(1) for f in filters], 1)
    assert np.allclose(net.pooled(rows), want, atol=1e-5)


def test_toxicity_of_held_out_documents(spark):
    """Made-up texts of random words, some with one of three made-up bad words."""
    r = random.Random(1)
    rows, labels = [], []
    for i in range(1500):
        words, toxic = [f"w{r.randint(0, 300)}" for _ in range(r.randint(5, 60))], int(r.random() < 0.2)
        if toxic:
            words[r.randrange(len(words))] = r.choice(["badone", "Badtwo", "badthree!"])
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, 1, toxic))
    got = toxicity.score_documents(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert np.mean([r.predicted == labels[r.doc_id][2] for r in got if r.held_out]) > 0.97
    assert all(r.held_out == held(r.doc_id) and r.predicted == (r.score >= 0.5) for r in got)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    none, unlabelled = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)
    languages = language_id.identify_languages(docs).collect()
    assert len(languages) == docs.count()
    assert {r.lang_pred for r in languages if r.doc_id in (0, 1, 2, 13, 14)} == {"und"}
    scores = toxicity.score_documents(docs, unlabelled).collect()
    assert len(scores) == docs.count() and all(r.score < 0.01 and r.predicted == 0 for r in scores)
    assert {r.lang_pred for r in language_id.identify_languages(docs.selectExpr("doc_id", "text", "string(null) as lang")).collect()} == {"und"}
    assert language_id.identify_languages(none).count() == toxicity.score_documents(none, unlabelled).count() == 0
