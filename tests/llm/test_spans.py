"""Test the array helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.hash_table import MISSING, HashTable
from riskloom.llm.spans import Spans, iter_chunks, distinct_per_group, hash_ngrams
from tests.llm.corpora import TEXTS, arrow_texts, many_examples


@many_examples
@given(st.lists(TEXTS, max_size=5), st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, size):
    word_lists = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    expected = [
        list(zip(*[words[shift:] for shift in range(size)])) for words in word_lists
    ]
    words = Spans.of(arrow_texts(texts)).words()
    hashes, bounds = hash_ngrams(words.hashes(), words.bounds, size)

    assert words.strings() == sum(word_lists, [])
    assert np.diff(bounds).tolist() == [len(ngrams) for ngrams in expected]
    pairs = set(zip(sum(expected, []), hashes.tolist()))
    assert len(pairs) == len(set(sum(expected, []))) == len(set(hashes.tolist()))
    assert np.diff(distinct_per_group(hashes, bounds)[1]).tolist() == [
        len({*ngrams}) for ngrams in expected
    ]


def test_terms_split_on_punctuation_and_stems_respect_utf8_boundaries():
    terms = Spans.of(arrow_texts(["«héé»—don’t", "x1,中文"])).terms()
    assert terms.strings() == ["héé", "don", "t", "x1", "中文"]
    assert terms.stems(2).strings() == ["hé", "do", "t", "x1", "中"]


def test_chunks_are_bounded_and_do_not_split_texts():
    texts = pa.array(["a" * 900] * 20 + ["b" * 50_000] + [""] * 100)
    chunks = list(iter_chunks(texts, 5000))
    assert pa.concat_arrays(chunks) == texts
    assert max(map(len, chunks)) <= 20


def test_hash_table_resolves_collisions():
    keys = (np.arange(1, 200, dtype=np.uint64) << 40) - 1
    table = HashTable.of(keys[::2], np.arange(100))
    assert table.get(keys[::2]).tolist() == list(range(100))
    assert set(table.get(keys[1::2])) == {MISSING}
