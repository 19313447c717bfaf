import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import DOCUMENTS, odd_documents
from usagebook.llm import byte_pairs, packing, token_counts
from usagebook.llm.pretokens import SPLIT_PATTERN, load_encoding, split_texts

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'strevmld1aé., 　½́\x1c\x85🙂", max_size=12), max_size=6))
def test_split_equals_the_pattern(texts):
    s = split_texts(texts)
    got = defaultdict(list)
    for i, text in enumerate(s.text.tolist()):
        got[text].append(s.piece(i))
    assert [got[i] for i in range(len(texts))] == [regex.findall(SPLIT_PATTERN, t) for t in texts]


def ids_by_library(texts):
    return [e.ids for e in Tokenizer.from_file(JSON).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_tokenizer(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(ids), len(ids) > 512)
                   for r, ids in zip(rows, ids_by_library([r.text for r in rows])))
    assert Counter(map(tuple, token_counts.count_tokens(docs, JSON).collect())) == want


def test_rare_words_are_counted_through_the_join(spark, monkeypatch):
    monkeypatch.setattr("usagebook.llm.word_tables.SAMPLED_DOCUMENTS", 1)
    test_counts_equal_the_tokenizer(spark)
    test_encoding_equals_the_library_and_decodes_to_the_text(spark)


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    docs = odd_documents(spark)
    encoding = load_encoding(RANKS)
    rows = docs.collect()
    ids = [encoding.encode_ordinary(r.text or "") for r in rows]
    got = byte_pairs.encode_documents(docs, RANKS).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((r.doc_id, tuple(i)) for r, i in zip(rows, ids))
    want = Counter((r.doc_id, len(i), hashlib.sha256(",".join(map(str, i)).encode()).hexdigest(),
                    hashlib.sha256((r.text or "").encode()).hexdigest()) for r, i in zip(rows, ids))
    assert Counter(map(tuple, byte_pairs.round_trip_digests(docs, RANKS).collect())) == want


def check_places(rows, capacity):
    """Sequences are filled from 0 without gaps or overlaps, and none holds more than it can."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for items in sequences.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_keeps_every_token_in_place(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    got = packing.pack_documents(docs, JSON, capacity=100, keep_ids=True).collect()
    used = check_places(got, 100)
    assert used <= 1.05 * sum(r.length for r in got) / 100 + 1
    want = Counter()
    for r, ids in zip(rows, ids_by_library([r.text for r in rows])):
        ids = ids + [0]
        first = len(ids) % 100 or 100
        for k, start in enumerate([0, *range(first, len(ids), 100)]):
            part = ids[start:first if k == 0 else start + 100]
            want[r.doc_id, k, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), tuple(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in got) == want


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), min_size=1), st.integers(50, 90))
def test_plan_places_every_item_once(counts, capacity):
    fill, placed = defaultdict(list), Counter()
    for length, low, high, each, first, at in packing.plan_sequences(counts, capacity):
        for i in range(high - low):
            fill[first + i // each].append((at + i % each * length, length))
            placed[length] += 1
    assert placed == counts
    for items in fill.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= capacity


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert token_counts.count_tokens(none, JSON).count() == 0
    assert byte_pairs.round_trip_digests(none, RANKS).count() == 0
    assert packing.pack_documents(none, JSON).count() == 0
