"""Declarative not-null and uniqueness tests that must pass before models are built."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.sources.schemas import MEMBERS, TRANSACTIONS, VISITS, Dataset


@dataclass(frozen=True)
class SourceTest:
    """A data quality test on one column.

    ``not_null`` counts the rows with a null value. ``unique`` counts the distinct non-null values
    that are duplicated. If the source has a ``load_time`` column, uniqueness is checked per load.
    """

    dataset: Dataset
    column: str
    kind: Literal["not_null", "unique"]

    def __post_init__(self) -> None:
        if self.kind not in ("not_null", "unique"):
            raise ValueError(f"unknown kind of test: {self.kind}")


SOURCE_TESTS = (
    SourceTest(MEMBERS, "member_id", "unique"),
    SourceTest(MEMBERS, "member_id", "not_null"),
    SourceTest(MEMBERS, "join_date", "not_null"),
    SourceTest(TRANSACTIONS, "txn_id", "not_null"),
    SourceTest(TRANSACTIONS, "member_id", "not_null"),
    SourceTest(VISITS, "visit_id", "not_null"),
    SourceTest(VISITS, "member_id", "not_null"),
)


def run_source_tests(
    sources: Mapping[Dataset, DataFrame], tests: Sequence[SourceTest] = SOURCE_TESTS
) -> DataFrame:
    """Return one row per test, even for empty sources. A dataset's not-null tests share one scan."""
    result_dfs = [
        _check_uniqueness(sources[test.dataset], test)
        for test in tests
        if test.kind == "unique"
    ]
    for dataset, df in sources.items():
        not_null_results = [
            _build_result_struct(
                test, F.count("*"), F.count_if(F.col(test.column).isNull())
            )
            for test in tests
            if test.dataset == dataset and test.kind == "not_null"
        ]
        if not_null_results:
            result_dfs.append(df.agg(F.array(*not_null_results).alias("results")))
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    all_results = reduce(DataFrame.unionByName, result_dfs).select(F.inline("results"))
    return all_results.withColumn("status", status)


def _check_uniqueness(df: DataFrame, test: SourceTest) -> DataFrame:
    scope_cols = ["load_time"] if "load_time" in df.columns else []
    duplicate_count = F.count_distinct(F.when(F.col("count") > 1, F.col(test.column)))
    result = _build_result_struct(test, zero_if_null(F.sum("count")), duplicate_count)
    return (
        df.groupBy(test.column, *scope_cols)
        .count()
        .agg(F.array(result).alias("results"))
    )


def _build_result_struct(
    test: SourceTest, rows_checked: Column, failures: Column
) -> Column:
    return F.struct(
        F.lit(test.dataset.name).alias("dataset"),
        F.lit(test.column).alias("column_name"),
        F.lit(test.kind).alias("test_name"),
        rows_checked.alias("rows_checked"),
        failures.alias("failures"),
    )
