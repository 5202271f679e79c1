"""Test the Jaccard join and its T-occurrence search against an all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import shingles
from riskloom.llm.divide_skip import InvertedIndex
from riskloom.llm.jaccard_join import find_near_duplicate_groups
from riskloom.llm.spans import counts_to_bounds
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    many_examples,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.tables import sort_rows, collect_rows


@many_examples
@given(st.lists(st.sets(st.integers(0, 11)), min_size=2), st.integers(1, 14), st.data())
def test_search_returns_all_candidates_meeting_min_overlap(
    token_sets, min_overlap, data
):
    tokens = np.array(
        [token for token_set in token_sets for token in token_set], np.int64
    )
    index = InvertedIndex(
        tokens,
        tokens % 3 + 1,
        counts_to_bounds([len(token_set) for token_set in token_sets]),
    )
    is_candidate = bytearray(
        [False, *(data.draw(st.integers(0, 4)) < 4 for _ in token_sets[1:])]
    )
    overlaps = [
        sum(token % 3 + 1 for token in token_set & token_sets[0])
        for token_set in token_sets
    ]
    expected = [
        (n, weight)
        for n, weight in enumerate(overlaps)
        if is_candidate[n] and weight >= min_overlap
    ]
    assert list(index.search(0, min_overlap, is_candidate)) == expected


def brute_force(rows: list[tuple], threshold: Fraction, size: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        } - {()}

    rows = sort_rows(rows)
    shingle_sets = [extract_shingles(text) for _, text in rows]
    roots = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            roots[roots == roots[[i, j]].max()] = roots[[i, j]].min()
    return sort_rows(
        (row[0], len(shingle_set), rows[n][0])
        for row, shingle_set, n in zip(rows, shingle_sets, roots)
    )


def generate_near_duplicates(rng: Random) -> list[str]:
    """Generate many edited or truncated copies, a chain of edits, shared passages and small clusters."""

    def mutate(words: list[str], n_edits: int) -> list[str]:
        words = words.copy()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = random_words(rng, 1)[0]
        return words

    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    chain = [random_words(rng, 100)]
    texts = [
        mutate(base, rng.randrange(7))[rng.choice([0, 0, 9, 25]) :] for _ in range(250)
    ]
    texts += [passage + random_words(rng, rng.randrange(3, 30)) for _ in range(100)]
    for _ in range(60):
        chain.append(mutate(chain[-1], rng.choice([2, 2, 3])))
        cluster_base = random_words(rng, rng.randrange(3, 70))
        texts += [mutate(cluster_base, rng.randrange(3)) for _ in range(3)]
    return [" ".join(words) for words in texts + chain]


@pytest.mark.parametrize(
    ("threshold", "size", "frequent_from"),
    [(Fraction(3, 4), 5, 2048), (Fraction(3, 5), 4, 1)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, threshold, size, frequent_from
):
    monkeypatch.setattr(shingles, "FREQUENT_FROM", frequent_from)
    rng = Random(size)
    texts = generate_near_duplicates(rng)
    boundary_texts = ["a b c d e f g", "A  b c d e f\tG h", "a b c d e f g h i j"]
    texts += [*boundary_texts, "É b", "é b", "ONE", "no id", LONG_TEXT[9000:]]
    rows = edge_case_rows() + list(
        zip(rng.sample(range(-5000, -10), len(texts)), texts)
    )
    duplicates = [(doc_id, texts[doc_id]) for doc_id in range(100, 600, 7)]
    docs = (
        documents(spark, rows)
        .union(documents(spark, duplicates))
        .union(documents(spark, duplicates))
    )
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(docs), threshold, size, 16
    )
    expected = brute_force(rows + duplicates * 2, threshold, size)
    assert collect_rows(result_df, "doc_id", "n_shingles", "component_id") == expected


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(documents(spark, []), Fraction(0))
