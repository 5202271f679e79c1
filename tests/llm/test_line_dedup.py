"""Test line deduplication against a brute-force reference, and its incremental index across batches."""

import re
from random import Random

import pytest

from riskloom.llm.line_dedup import SORTED_SCAN_SETTINGS, LineIndex, dedup_lines
from riskloom.session import session_settings
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import (
    OUTAGE_MESSAGE,
    failing_writes,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_rows,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    first_doc_ids, results = {}, []
    for doc_id, text in sort_rows(rows):
        lines = (text or "").split("\n")
        retained = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_doc_ids.setdefault(normalize(x), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("batches", [1, 4])
def test_keeps_duplicate_lines_only_in_first_document(spark, like_a_cluster, batches):
    rng = Random(batches)
    line_pool = [
        "nine char",
        "ten chars!",
        " TEN Chars!\r",
        "ééééééééé",
        "École libre",
        "école libre",
    ]
    line_pool += ["", *(f"line number {number}" for number in range(150))]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(12))))
        for n in range(-40, 80)
    ]
    rows += [
        *edge_case_rows(),
        (90, LONG_TEXT[5000:]),
        (None, "ten chars!\nonly without an id"),
    ] * 2
    rows += [(-(2**63), "line number 1\nline number 1"), (2**63 - 2, "line number 1")]
    rows += [
        (n, "\n".join(f"my line {n} {m % 9000}" for m in range(20_000)))
        for n in (-9, 40, 60)
    ]
    result_df = dedup_lines(with_conflicting_columns(documents(spark, rows)), batches)
    expected = [(*row, "mine") for row in brute_force(rows)]
    assert (
        collect_rows(result_df, "doc_id", "text", "n_lines", "n_dropped", "doc_order")
        == expected
    )


def test_index_persists_across_compactions_failures_and_replays(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")

    def add_batch(day: int) -> list[tuple]:
        text = "\n".join(f"news of day {number}" for number in range(day + 1))
        index = LineIndex(spark, index_dir, buckets=2 + day, fanout=2)
        return collect_rows(
            index.add(documents(spark, [(-day, text)]), f"day/{day}*"), "text"
        )

    for day in range(4):
        assert add_batch(day) == [(f"news of day {day}",)]
    with failing_writes(index_dir), pytest.raises(OSError, match=OUTAGE_MESSAGE):
        add_batch(4)
    assert [add_batch(4), add_batch(1)] == [[("news of day 4",)], [("news of day 1",)]]
    index = LineIndex(spark, index_dir)
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]

    lines = create_df(spark, "high bigint, low bigint, doc_order bigint", [(1, 2, 3)])
    with session_settings(spark, SORTED_SCAN_SETTINGS):
        operators = re.findall(
            r"^\(\d+\) (\w+)",
            get_physical_plan(index.unseen(lines, index.levels)),
            re.M,
        )
    operators_after_sort = operators[operators.index("Sort") + 1 :]
    assert operators_after_sort.count("SortMergeJoin") == 2
    assert not {"Sort", "Exchange"} & set(operators_after_sort)
