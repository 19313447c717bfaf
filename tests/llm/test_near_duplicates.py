import random
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.texts import DOCUMENTS, documents, odd_documents
from usagebook.llm import near_duplicates
from usagebook.llm.components import connected, spanning_links


def weights(text, size=5):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    if not words:
        return Counter()
    return Counter(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def similarity(a, b):
    """Probability Jaccard similarity straight from its definition."""
    return sum(1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in a | b) for i in a.keys() & b.keys())


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def made_up_texts():
    """Random word lists with copies that differ in a few words, in case or in repeated parts."""
    r = random.Random(3)
    texts = []
    for _ in range(25):
        base = [f"w{r.randint(0, 500)}" for _ in range(r.randint(3, 150))]
        texts.append(" ".join(base))
        for _ in range(r.randint(0, 6)):
            copy = list(base)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = f"new{r.randint(0, 99)}"
            if r.random() < 0.2:
                copy += copy[:len(copy) // 10]
            texts.append(" ".join(copy).upper() if r.random() < 0.3 else ",  ".join(copy))
    return texts


@pytest.mark.parametrize("block", [256, 4])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = made_up_texts()
    sets = [weights(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(sets[i], sets[j]) >= 0.8]
    assert len(links) > 20
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in got} == smallest_reachable(range(len(texts)), links)
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)


def test_exact_similarity_equals_the_definition():
    r = random.Random(1)
    for _ in range(200):
        a, b = ({k: r.randint(1, 4) for k in r.sample(range(9), r.randint(1, 9))} for _ in range(2))
        got = near_duplicates.probability_jaccard(*(np.array(x) for d in (a, b) for x in zip(*sorted(d.items()))))
        assert got == pytest.approx(similarity(Counter(a), Counter(b)))


def test_signatures_estimate_the_similarity():
    a = " ".join(f"w{i}" for i in range(200)) + " w1 w2 w3 w4 w5 w6" * 3
    b = " ".join(f"w{i}" for i in range(20, 220)) + " w1 w2 w3 w4 w5 w6" * 5
    s = near_duplicates.signatures(near_duplicates.weighted_shingles([a, b], 5), 2, 4000)
    assert (s[0] == s[1]).mean() == pytest.approx(similarity(weights(a), weights(b)), abs=0.04)


def test_odd_rows_stay(spark):
    docs = odd_documents(spark)
    got = near_duplicates.near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    by_id = {r.doc_id: r for r in got}
    assert by_id[16].group_id == by_id[15].group_id == 15 and not by_id[16].kept and by_id[15].kept
    assert all(by_id[i].kept for i in (0, 1, 2, 14, None))
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_components(spark):
    r = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(r.randint(50, 99), r.randint(100, 200)) for _ in range(80)] + [(300, 300)]
    want = smallest_reachable({n for e in links if e[0] != e[1] for n in e}, links[:-1])
    got = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {x.node: x.component for x in got} == want and len(got) == len(want)
    a, b = spanning_links(301, *np.array(links).T)
    assert smallest_reachable(range(301), list(zip(a.tolist(), b.tolist()))) == smallest_reachable(range(301), links)
