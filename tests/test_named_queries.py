"""End-to-end tests for all named queries: parity with plain SQL, query plans and empty input."""

from pathlib import Path

import pytest

from riskloom.jobs import discover_queries, get_query_description
from riskloom.plain_sql import plain_sql, sql_path
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_path(query).exists()]

# Each query's output column names and types, which downstream consumers rely on.
EXPECTED_COLUMNS_PATH = Path(__file__).with_name("query_columns.txt")
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in EXPECTED_COLUMNS_PATH.read_text().splitlines()
)

# Cross joins, broadcasts that bypass the size threshold, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = ("CartesianProduct", "Broadcast", "BatchEvalPython")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(plain_sql(QUERIES[name]), request.getfixturevalue(tables))
    assert expected.num_rows > 0, "the tables should give the query something to find"
    _, actual = results[name, tables].result()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward_tables"])
def test_query_plans_have_no_unscalable_operators(event_log, results, name, tables):
    results[name, tables].result()
    plans = event_log.plans(f"{name} on {tables}")
    assert any("FileScan" in plan for plan in plans)
    assert [
        op for op in UNSCALABLE_OPERATORS if any(op in plan for plan in plans)
    ] == []


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward_tables"])
def test_query_output_matches_expected_schema(results, name, tables):
    result_df, _ = results[name, tables].result()
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_query_handles_empty_tables(empty_tables, results, name, tables):
    _, actual = results[name, tables].result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(actual, run_sql(plain_sql(QUERIES[name]), empty_tables))
    else:
        assert actual.num_rows == 0


def test_every_query_has_one_sentence_description():
    assert all(get_query_description(query).endswith(".") for query in QUERIES.values())
