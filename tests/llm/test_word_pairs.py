import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import DOCUMENTS, odd_documents
from usagebook.llm import word_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(library, texts):
    vocabulary = word_pairs.load_vocabulary(PATH)
    for text, ids in zip(texts, word_pairs.WordEncoder(vocabulary).encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text[:100]
        assert "".join(word_pairs.decoded_parts(ids, vocabulary, 3)) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n'strevmldaeTHINABé́ΣİǅՀ٣½\x1c\x85日🙂.,!", max_size=40), min_size=1, max_size=4))
def test_ids_equal_the_library(texts):
    check(Tokenizer.from_file(PATH), texts)


def test_long_words_repeats_special_strings_and_new_characters(library):
    letters = np.random.default_rng(1).choice(list("abcdeé"), 3000)
    # Made up for the test; the last text has a character that is newer than Python's tables.
    check(library, ["a" * 999, "abab" * 200, "".join(letters), "x<|endoftext|>The<|startoftext|><|ENDOFTEXT|>", "", "new ˈ\U0001fadc࢏ end"])
    check(library, ["word " * 400_000])  # longer than what is split at once


def test_words_are_forgotten_without_effect(library, monkeypatch):
    monkeypatch.setattr(word_pairs, "WORDS_KEPT", 5)
    encoder = word_pairs.WordEncoder(word_pairs.load_vocabulary(PATH))
    for text in ["one two three four five six", "seven one two", "three eight"] * 2:
        assert encoder.encode([text, text])[1].tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_come_back_decoded(spark, library):
    docs = odd_documents(spark)
    rows = docs.collect()
    ids = [e.ids for e in library.encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    texts = [library.decode(i, skip_special_tokens=False) for i in ids]
    encoded = word_pairs.encode_documents(docs, PATH)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((r.doc_id, tuple(i)) for r, i in zip(rows, ids))
    assert Counter(map(tuple, word_pairs.decode_documents(encoded, PATH).collect())) == Counter((r.doc_id, t) for r, t in zip(rows, texts))
    want = Counter((r.doc_id, len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
                   for r, i, t in zip(rows, ids, texts))
    assert Counter(map(tuple, word_pairs.round_trip_digests(docs, PATH).collect())) == want
    assert word_pairs.round_trip_digests(spark.createDataFrame([], DOCUMENTS), PATH).isEmpty()
