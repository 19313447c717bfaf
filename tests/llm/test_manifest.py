import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, odd_documents
from usagebook.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    n_chars = None if row.n_chars is None else row.n_chars + more
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, n_chars, row.text)))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def plain(rows, altered):
    """The same table, with whole trees in memory."""
    groups = defaultdict(list)
    for r in rows:
        groups[r.lang].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r)))
    trees = [levels([leaf(r) for r in groups[g]]) for g in names]
    top = levels([t[-1][0] for t in trees])
    for k, (name, tree) in enumerate(zip(names, trees)):
        for i, row in enumerate(groups[name]):
            node, siblings = leaf(row, altered(row)), []
            for nodes, place in ((tree, i), (top, k)):
                for level in nodes[:-1]:
                    run = level[place // 2 * 2:place // 2 * 2 + 2]
                    before, after = run[:place % 2], run[place % 2 + 1:]
                    node, place, siblings = digest(*before, node, *after), place // 2, siblings + before + after
            yield row.doc_id, tree[0][i], tree[-1][0], top[-1][0], digest(*siblings), node, node == top[-1][0]


@pytest.fixture(params=[10, 1])
def digit(request, monkeypatch):
    """Records of many levels, and of a single one, so that small tables have deep trees of records."""
    monkeypatch.setattr(manifest, "DIGIT", request.param)
    monkeypatch.setattr(manifest, "FAN_OUT", 1 << request.param)


def test_manifest_equals_whole_trees(spark, digit):
    languages = spark.createDataFrame([(100 + i, f"text {i % 5}", lang, "made up", i if i % 4 else None) for i, lang in
                                       enumerate(["en"] * 7 + ["de"] * 4 + ["é"] + [None] * 2)], DOCUMENTS)
    docs = odd_documents(spark).unionByName(languages, allowMissingColumns=True)
    got = manifest.verify_documents(docs, F.col("doc_id") % 3 == 0).collect()
    want = list(plain(docs.collect(), lambda r: int(r.doc_id is not None and r.doc_id % 3 == 0)))
    assert Counter(map(tuple, got)) == Counter(want)
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark):
    row = spark.createDataFrame([(1, "a", "en", "s", 1)], DOCUMENTS)
    got = manifest.verify_documents(row, F.lit(False)).first()
    assert got.leaf == got.subroot == got.root == got.folded_root == leaf(row.first()) and got.proof_sha256 == digest("")
    assert manifest.verify_documents(row.where("false"), F.lit(False)).isEmpty()
