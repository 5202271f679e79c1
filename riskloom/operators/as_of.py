"""As-of joins that match each row to the version of its key in effect on the row's date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import KEY_COUNT_COLUMN, join_key_summary


def forward_fill(
    daily_df: DataFrame, versions_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Add the attributes of the latest version on or before each row's date, or nulls if none.

    Both inputs must have only a few rows per key and date (``versions_df`` at most one), so the
    date range bounds each window partition. A single window pass avoids joining each row to every
    version of its key.
    """
    attributes = [
        column for column in versions_df.columns if column not in (key, date_col)
    ]
    version_structs_df = versions_df.select(
        key, date_col, F.struct(*attributes).alias("_version")
    )
    is_probe = F.col("_version").isNull()
    key_window = Window.partitionBy(key).orderBy(date_col, is_probe)
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily_df.unionByName(version_structs_df, allowMissingColumns=True)
        .withColumn("_known", F.last("_version", ignorenulls=True).over(running_window))
        .filter(is_probe)
        .select(*daily_df.columns, "_known.*")
    )


def as_of_join(
    df: DataFrame, versions_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Run ``forward_fill`` per distinct key and date, then join back to any number of rows."""
    daily_df = df.groupBy(key, date_col).agg(F.count("*").alias(KEY_COUNT_COLUMN))
    return join_key_summary(
        df, forward_fill(daily_df, versions_df, key, date_col), [key, date_col], "left"
    )
