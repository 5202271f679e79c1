"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this pattern as a partial group limit before the shuffle: each map task emits at
    most ``limit`` rows per key, so hot keys don't skew the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate to one complete row per key, treating null as a key value.

    Ties in ``order_by`` are broken by the non-key columns, ascending with nulls last, so the
    result doesn't depend on input order.
    """
    tiebreakers = [
        F.asc_nulls_last(column) for column in df.columns if column not in keys
    ]
    return top_per_key(df, keys, [*order_by, *tiebreakers], 1, "_position").drop(
        "_position"
    )


def latest_per_key(
    df: DataFrame, key: str, time_col: str = "load_time", through: str | None = None
) -> DataFrame:
    """Return the latest row per non-null key, breaking ties by the other columns, ascending.

    If ``through`` is set, later columns (except the key and timestamp) are pruned from the scan and
    shuffle. They only break ties between rows that match on all earlier columns, so the returned
    values are unaffected.
    """
    if through is not None:
        selected_cols = df.columns[: df.columns.index(through) + 1]
        df = df.select(
            *[name for name in df.columns if name in (*selected_cols, key, time_col)]
        )
    return first_per_key(df.filter(F.col(key).isNotNull()), [key], [F.desc(time_col)])


def get_latest_member_rows(member_loads_df: DataFrame) -> DataFrame:
    """Return the latest row per member id, assuming member ids are unique within each load.

    No tiebreakers are needed, so Spark can prune columns that aren't used downstream.
    """
    non_null_df = member_loads_df.filter(F.col("member_id").isNotNull())
    latest_df = top_per_key(
        non_null_df, ["member_id"], [F.desc("load_time")], 1, "_position"
    )
    return latest_df.drop("_position")
