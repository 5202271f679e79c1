"""Backfill late-arriving and corrected payments into a table partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import year_and_month
from riskloom.functions.money import rounded_sum_or_zero
from riskloom.operators.columns import union_with_label
from riskloom.operators.dedupe import latest_per_key
from riskloom.operators.merge import merge_into
from riskloom.sources.schemas import MONTH_COLUMNS, TRANSACTIONS
from riskloom.storage.table import StoredTable


def build_monthly_payments(transactions_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, with year and month partition columns."""
    return latest_per_key(transactions_df, TRANSACTIONS.key).select(
        "*", *year_and_month("txn_date")
    )


def backfill(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Upsert a newer batch into a ``build_monthly_payments`` table and return a monthly summary.

    A month is ``touched`` if a payment in the batch is removed from or written to it. A payment
    with a corrected date leaves no stale duplicate, and months with no removed or replaced rows
    keep their existing files.
    """
    before_df = table.read()
    touched_partitions = merge_into(
        table, build_monthly_payments(batch_df), TRANSACTIONS.key, check_keys=False
    )
    snapshots = {
        "before": before_df.select(*MONTH_COLUMNS),
        "after": table.read().select(*MONTH_COLUMNS, "amount"),
    }
    touched_months = [f"{year}-{month}" for year, month in touched_partitions]
    return (
        union_with_label(snapshots, "state")
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count_if(F.col("state") == "before").alias("rows_before"),
            F.count_if(F.col("state") == "after").alias("rows_after"),
            rounded_sum_or_zero("amount").alias("amount_after"),
        )
        .withColumn("touched", F.concat_ws("-", *MONTH_COLUMNS).isin(touched_months))
    )
