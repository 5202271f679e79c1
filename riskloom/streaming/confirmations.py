"""Streaming job that joins payments with their subsequent fraud verdicts.

A watermarked stream-stream join would put every payment into a state store and scan all of them in
each micro-batch, although only one in hundreds gets a fraud verdict. Instead, both streams are
persisted to Parquet tables partitioned by month, and each batch is joined only with the partitions
in its join window. This is much cheaper and never drops out-of-order rows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.dates import months_spanned, year_and_month
from riskloom.operators.joins import lookup_join
from riskloom.session import run_in_parallel
from riskloom.sources.schemas import MONTH_COLUMNS
from riskloom.storage.table import StoredTable
from riskloom.streaming.sinks import update_table

# Columns persisted as join state for each stream.
PAYMENT_COLUMNS = ("txn_id", "member_id", "merchant", "amount", "load_time")
VERDICT_COLUMNS = ("txn_id", "reviewed_at")


def confirmed_fraud(
    transactions: DataFrame,
    reviews: DataFrame,
    target: StoredTable,
    within: timedelta = timedelta(hours=720),
) -> DataStreamWriter:
    """Append transactions joined with fraud verdicts issued at most ``within`` after load time.

    Each match is emitted by the micro-batch that contains the last of its two rows to arrive.
    """
    spark = target.spark
    payment_state = StoredTable(spark, f"{target.path}_payments", MONTH_COLUMNS)
    verdict_state = StoredTable(spark, f"{target.path}_verdicts", MONTH_COLUMNS)
    load_time = F.col("load_time")
    reviewed_at = F.col("reviewed_at")

    def join_verdicts(payments: DataFrame, verdicts: DataFrame) -> DataFrame:
        sides = payments.select(*PAYMENT_COLUMNS), verdicts.select(*VERDICT_COLUMNS)
        return lookup_join(*sides, ["txn_id"]).filter(
            reviewed_at.between(load_time, load_time + within)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        (first_load, last_load, first_review, last_review), *_ = run_in_parallel(
            spark,
            batch.agg(
                F.min(load_time),
                F.max(load_time),
                F.min(reviewed_at),
                F.max(reviewed_at),
            ).first,
            partial(
                _append_to_join_state,
                payment_state,
                batch.select(*PAYMENT_COLUMNS),
                "load_time",
                batch_id,
            ),
            partial(
                _append_to_join_state,
                verdict_state,
                batch.select(*VERDICT_COLUMNS),
                "reviewed_at",
                batch_id,
            ),
        )
        lookahead_months = (
            months_spanned(first_load, last_load + within) if last_load else ()
        )
        lookback_months = (
            months_spanned(first_review - within, last_review) if last_review else ()
        )
        is_new = F.col("batch_id") == batch_id
        new_payment_matches = join_verdicts(
            payment_state.read(lookahead_months).filter(is_new),
            verdict_state.read(lookahead_months),
        )
        prior_payment_matches = join_verdicts(
            payment_state.read(lookback_months).filter(~is_new),
            verdict_state.read(lookback_months).filter(is_new),
        )
        target.append(new_payment_matches.unionByName(prior_payment_matches), batch_id)

    fraud_verdicts = reviews.filter(F.col("is_fraud") == 1).select(*VERDICT_COLUMNS)
    events = transactions.select(*PAYMENT_COLUMNS).unionByName(
        fraud_verdicts, allowMissingColumns=True
    )
    return update_table(
        events.filter(F.col("txn_id").isNotNull()), target, process_batch
    )


def _append_to_join_state(
    table: StoredTable, batch: DataFrame, time: str, batch_id: int
) -> None:
    """Append one stream's rows, identified by a non-null ``time`` column, to its state table."""
    batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
    table.append(
        batch.dropna(subset=time).select("*", batch_id_col, *year_and_month(time)),
        batch_id,
    )
