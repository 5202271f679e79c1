"""Test that packing places each token exactly once, fills sequences and balances their costs."""

from collections import defaultdict
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.packing import PackingPlan, assemble_sequences, pack_documents
from riskloom.llm.queries import PACKING_TOKENIZER
from riskloom.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    many_examples,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.tables import sort_rows, get_physical_plan


def test_selects_sequence_by_lowest_cost_rather_than_free_space():
    """With [6] and [4, 3] placed, the second sequence has more tokens but costs less (32 vs. 42)."""
    pieces = PackingPlan(capacity=10, attention_parity=1).place([3, 6, 2, 4, 2])
    assert [(sequence, document) for sequence, _, document, _, _ in pieces] == [
        *[(0, 1), (0, 4)],
        *[(1, 3), (1, 0), (1, 2)],
    ]


@many_examples
@given(st.lists(st.integers(1, 40), max_size=30))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths):
    sequence_lengths = defaultdict(int)
    covered_positions = defaultdict(list)
    for sequence, offset, document, start, length in PackingPlan(capacity=16).place(
        lengths
    ):
        assert offset == sequence_lengths[sequence] and 0 < length <= 16 - offset
        sequence_lengths[sequence] += length
        covered_positions[document] += range(start, start + length)
    assert [sorted(covered_positions[n]) for n in range(len(lengths))] == [
        [*range(n)] for n in lengths
    ]
    assert len(sequence_lengths) == -(-sum(lengths) // 16)


def test_balances_sequence_costs_when_lengths_allow():
    rng = Random(1)
    plan = PackingPlan()
    costs = defaultdict(float)
    for sequence, *_, length in plan.place(
        [rng.randrange(1, 1500) for _ in range(2000)]
    ):
        costs[sequence] += plan.cost(length)
    assert max(costs.values()) < 1.02 * np.mean(list(costs.values()))


def test_packed_sequences_preserve_all_token_ids(spark):
    rng = Random(2)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    rows = edge_case_rows() + [
        (n, " ".join(random_words(rng, rng.randrange(99)))) for n in range(10, 200)
    ]
    plan = PackingPlan(capacity=256, pool_sequences=8)
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), path, 2, plan
    )
    assert "Exchange" not in get_physical_plan(packed_df)

    tokenizer = Tokenizer.from_file(path)
    pieces = packed_df.collect()
    encoded_docs = [(n, [*tokenizer.encode(text or "").ids, 2]) for n, text in rows]
    expected = [
        (n, len(ids), position, token_id)
        for n, ids in encoded_docs
        for position, token_id in enumerate(ids)
    ]
    assert sort_rows(expected) == sort_rows(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 9, 256).collect()
    }
    assert len(expected) > 0.99 * 256 * len(sequences)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        n_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[n_tokens:].tolist() == [9] * (
            256 - n_tokens
        )
