"""Conformed member, visit and transaction dimensions and their incremental merges."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import flag
from riskloom.functions.dates import timestamp_literal, year_and_month
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.dedupe import latest_per_key
from riskloom.operators.merge import filter_above_high_water_mark, merge_into
from riskloom.plans.staging import (
    select_member_columns,
    stg_transactions,
    select_visit_columns,
)
from riskloom.session import run_in_parallel
from riskloom.storage.table import StoredTable

SOURCE_TIME_COLUMN = "source_load_time"


def conform_members(source: DataFrame) -> DataFrame:
    """Map all source rows to the member dimension schema."""
    df = select_member_columns(source).withColumnRenamed(
        "load_time", SOURCE_TIME_COLUMN
    )
    return df.withColumn("join_year", F.year("join_date"))


def conform_visits(source: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Map all source rows to the visit dimension schema."""
    df = select_visit_columns(source, rules).withColumnRenamed(
        "load_time", SOURCE_TIME_COLUMN
    )
    return df.select("*", *year_and_month("visit_date"))


def conform_transactions(
    source: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Map all source rows to the transaction dimension schema.

    ``merchant_flag`` uses an exact name match, not the cleaned dataset's broader keyword match.
    """
    df = stg_transactions(source, rules).withColumnRenamed(
        "load_time", SOURCE_TIME_COLUMN
    )
    merchant_flag = flag(rules.is_suspicious_merchant()).alias("merchant_flag")
    return df.select("*", *year_and_month("txn_date"), merchant_flag)


def with_modified_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a ``modified_time`` audit column set to ``run_time``."""
    return df.withColumn("modified_time", timestamp_literal(run_time))


def null_key_table(dimension: StoredTable) -> StoredTable:
    """Return the quarantine table for rows that cannot be merged because their key is null."""
    return StoredTable(dimension.spark, f"{dimension.path}_null_keys")


def merge_dimension(
    dimension: StoredTable, conformed_df: DataFrame, key: str, run_time: datetime
) -> None:
    """Upsert the latest record per key above the dimension's high-water mark.

    Rows with a null key go to a quarantine table with its own high-water mark, so a run that fails
    between the two writes can be retried without losing or duplicating rows in either table.
    """

    def upsert_changes() -> None:
        changes = latest_per_key(
            filter_above_high_water_mark(conformed_df, dimension, SOURCE_TIME_COLUMN),
            key,
            SOURCE_TIME_COLUMN,
        )
        merge_into(
            dimension, with_modified_time(changes, run_time), key, check_keys=False
        )

    def quarantine_null_keys() -> None:
        quarantine_table = null_key_table(dimension)
        quarantine_table.append(
            filter_above_high_water_mark(
                conformed_df.filter(F.col(key).isNull()),
                quarantine_table,
                SOURCE_TIME_COLUMN,
            )
        )

    run_in_parallel(dimension.spark, upsert_changes, quarantine_null_keys)
