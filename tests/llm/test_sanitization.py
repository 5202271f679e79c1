"""Test detection and redaction of PII and quasi-identifiers. All personal data is synthetic."""

import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.personal_data import find_identifiers, may_contain_identifiers, redact
from riskloom.llm.sanitization import DisclosurePolicy, find_sensitive_spans, sanitize
from tests.llm.corpora import (
    LONG_TEXT,
    arrow_texts,
    documents,
    many_examples,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.tables import sort_rows, collect_rows

CARD = "4111 1111-1111 1111"
FRAGMENTS = [*"a_.@+- é٣", "b.c", "@d.e", "1.2", "256", "007", "+15550", CARD]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
    luhn_digits = [
        2 * d - 9 * (d > 4) if position % 2 else d for position, d in enumerate(digits)
    ]
    return {
        "email": True,
        "ip": all(int(octet) <= 255 for octet in re.findall("[0-9]+", matched_text)),
        "card": 12 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@many_examples
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments * 2)
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    assert [span[:3] for span in find_identifiers(text)] == sorted(
        expected, key=lambda span: span[1]
    )
    assert may_contain_identifiers(arrow_texts([text]))[0] or not expected


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (f"é {CARD}, 10.0.0.255 or +1 (555) 010-9999.", "é [CARD], [IP] or [PHONE]."),
        ("4111 1111 1111 1112, 10.0.0.256 or +1 555 010", None),
        ("a@10.0.0.1 and a@b.c_d@e.f", "[EMAIL] and [EMAIL][EMAIL]"),
        (f"10.0.0.1 {CARD}", "[IP] [CARD]"),
        pytest.param(
            "a" * 10**6 + "@ " + "9" * 10**5 + ".1.1.1", None, id="long words"
        ),
    ],
)
def test_redacts_only_valid_identifiers(text, redacted):
    assert redact(text, find_identifiers(text)) == (redacted or text)


@pytest.mark.parametrize(
    ("policy", "seen_once"),
    [(DisclosurePolicy(), ""), (DisclosurePolicy(min_texts=2), "Quorp")],
)
def test_quasi_identifiers_are_generalized_or_removed(
    spark, like_a_cluster, policy, seen_once
):
    """Zyxt and Harborview occur only with Ann's email, but other words share the prefix "har"."""
    rng = Random(1)
    clean_texts = [
        f"the harvest near {' '.join(random_words(rng, 20))}" for _ in range(200)
    ]
    padding = " the" * 9
    pii_texts = [
        "the Zyxt near Harborview ann@example.com",
        f"é zyxt{padding} ANN@example.com near harborview zyxt",
        f"Quorp near {CARD}",
        f"Quorp near {CARD}",
        f"Wibble{padding} 10.0.0.1",
        f"Wibble{padding} the 10.0.0.1",
    ]
    docs = documents(spark, enumerate(pii_texts + clean_texts))
    assert [text for _, text in collect_rows(sanitize(docs, policy))] == [
        "the  near Har* [EMAIL]",
        f"é {padding} [EMAIL] near har* ",
        f"{seen_once} near [CARD]",
        f"{seen_once} near [CARD]",
        f"Wibble{padding} [IP]",
        f"Wibble{padding} the [IP]",
        *clean_texts,
    ]


def test_edge_cases_preserve_columns_and_spans_use_code_point_offsets(spark):
    pii_rows = [
        (None, "😀 a@b.cc"),
        *[(3, "a@10.0.0.1")] * 2,
        (8, f"{LONG_TEXT}: {CARD}"),
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows() + pii_rows))
    result_df = find_sensitive_spans(docs)
    spans = [
        (row.doc_id, [span[:3] for span in row.spans], row.finding)
        for row in result_df.collect()
    ]
    assert result_df.columns == docs.columns
    assert sort_rows(spans) == sort_rows(
        [(doc_id, [], "mine") for doc_id, _ in edge_case_rows()]
        + [(None, [("removed", 0, 1), ("email", 2, 8)], "mine")]
        + [(3, [("email", 0, 10), ("ip", 2, 10)], "mine")] * 2
        + [(8, [("card", len(LONG_TEXT) + 2, len(LONG_TEXT) + 21)], "mine")]
    )
