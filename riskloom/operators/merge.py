"""Upserts into stored tables and high-water marks for incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import timestamp_literal
from riskloom.operators.joins import fits_broadcast, single_pass_join
from riskloom.storage.folders import rebalance_for_write
from riskloom.storage.scratch import materialized
from riskloom.storage.table import Partition, StoredTable

# The high-water mark of an empty table.
DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1)


def compute_high_water_mark(df: DataFrame, time_col: str) -> datetime:
    """Return the latest timestamp in ``time_col``, or the default if there is none."""
    return df.agg(F.max(time_col)).first()[0] or DEFAULT_HIGH_WATER_MARK


def get_stored_high_water_mark(table: StoredTable, time_col: str) -> datetime:
    """Return the high-water mark recorded at write time, or compute it if none was recorded."""
    marks = table.version().marks or {}
    if time_col not in marks:
        return compute_high_water_mark(table.read(), time_col)
    return (
        datetime.fromisoformat(marks[time_col])
        if marks[time_col]
        else DEFAULT_HIGH_WATER_MARK
    )


def filter_above_high_water_mark(
    df: DataFrame, table: StoredTable, time_col: str
) -> DataFrame:
    """Return rows strictly above the table's high-water mark, or all rows if there is no table."""
    if not table.exists():
        return df
    return df.filter(
        F.col(time_col) > timestamp_literal(get_stored_high_water_mark(table, time_col))
    )


def validate_merge_keys(changes_df: DataFrame, key: str) -> None:
    """Raise ValueError on null or duplicate keys, which would make the merge ambiguous."""
    counts_df = changes_df.groupBy(key).count()
    invalid_row = counts_df.filter(F.col(key).isNull() | (F.col("count") > 1)).first()
    if invalid_row:
        raise ValueError(
            f"can't merge {invalid_row['count']} row(s) with {key} {invalid_row[key]}"
        )


def anti_join_on_key(target_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key is not in ``keys_df``."""
    return single_pass_join(target_df, keys_df.select(key), [key], "left_anti")


def semi_join_on_key(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return target rows (assumed few per key) whose key is in the batch, which may repeat keys."""
    return single_pass_join(
        target_df, batch_df.select(key).distinct(), [key], "left_semi"
    )


def collect_partitions(df: DataFrame, table: StoredTable) -> set[Partition]:
    """Collect the table partitions present in ``df``; monthly partitioning keeps this set small."""
    return {tuple(row) for row in df.select(*table.partition_by).distinct().collect()}


def merge_into(
    table: StoredTable,
    changes_df: DataFrame,
    key: str,
    *,
    check_keys: bool = True,
    keys_from: DataFrame | None = None,
) -> set[Partition]:
    """Upsert changes by key, replacing matched rows in full and inserting the rest.

    The first merge creates the table, and keys are never deleted. In a partitioned table, only
    partitions containing an updated key are rewritten; others are just appended to. Returns both
    kinds of partition. ``check_keys=False`` saves a pass when keys are unique by construction.

    For an unpartitioned table, only the changes are written, superseding matched rows on read. If
    most rows change, pass ``keys_from``, a cheap DataFrame with the same keys as the changes, to
    rewrite the table instead.
    """
    if check_keys:
        validate_merge_keys(changes_df, key)
    if not table.exists():
        table.replace(changes_df)
    elif table.partition_by:
        with materialized(changes_df) as batch_df:
            return _merge_partitions(table, batch_df, key)
    elif keys_from is None:
        table.upsert(changes_df, [key])
    else:
        table.replace(
            anti_join_on_key(table.read(), keys_from, key).unionByName(changes_df)
        )
    return set()


def _merge_partitions(
    table: StoredTable, batch_df: DataFrame, key: str
) -> set[Partition]:
    """Find the matched rows in one scan of the key column, then rewrite their partitions.

    The scan skips files outside the batch's key range. Most keys in a batch are new, so the matched
    keys are often small enough to broadcast even when the batch isn't. In that case the existing
    rows are rewritten without a shuffle.
    """
    key_ranges = (
        batch_df.groupBy(*table.partition_by).agg(F.min(key), F.max(key)).collect()
    )
    if not key_ranges:
        return set()
    in_range = F.col(key).between(
        min(row[-2] for row in key_ranges), max(row[-1] for row in key_ranges)
    )
    candidates_df = table.read().select(key, *table.partition_by).filter(in_range)
    matched_df = single_pass_join(
        candidates_df, batch_df.select(key), [key], "left_semi"
    )
    with materialized(matched_df) as stale_df:
        stale_partitions = collect_partitions(stale_df, table)
        target_df = table.read(stale_partitions)
        partition_cols = table.partition_by
        if fits_broadcast(stale_df.select(key)):
            merged_df = anti_join_on_key(target_df, stale_df, key).unionByName(
                rebalance_for_write(batch_df, partition_cols)
            )
        else:
            merged_df = rebalance_for_write(
                anti_join_on_key(target_df, batch_df, key).unionByName(batch_df),
                partition_cols,
            )
        table.replace_partitions(merged_df, stale_partitions)
    return stale_partitions | {row[:-2] for row in key_ranges}
