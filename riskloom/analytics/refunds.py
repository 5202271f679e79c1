"""Reconciliation of refunds against payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.money import from_cents, to_cents
from riskloom.operators.dedupe import latest_per_key
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import with_running_totals
from riskloom.storage.scratch import materialize


def find_uncovered_refunds(payments: DataFrame) -> DataFrame:
    """Find days when refunds exceed a member's cumulative net payments to the merchant.

    ``balance`` is the running total of payments minus refunds per member and merchant. Many of
    these refunds relate to payments that predate the available history, so results are only
    candidates for review. ``rank`` orders them by uncovered amount, descending, and
    ``share_so_far`` is the cumulative share of the uncovered total. Pre-aggregating by day bounds
    the window partition size, even for high-volume pooled accounts.
    """
    cents = to_cents("amount")
    keys = ["member_id", "merchant", "txn_date"]
    daily_totals = (
        payments.filter(F.col("merchant").isNotNull() & (F.col("amount") != 0))
        .groupBy(*keys)
        .agg(
            F.sum(cents).alias("net"),
            F.sum(F.when(cents < 0, -cents)).alias("refunded"),
        )
    )
    running_window = Window.partitionBy("member_id", "merchant").orderBy("txn_date")
    uncovered = materialize(
        daily_totals.withColumn("balance", F.sum("net").over(running_window))
        .filter((F.col("refunded") > 0) & (F.col("balance") < 0))
        .withColumn("uncovered", F.least("refunded", -F.col("balance")))
    )
    order = [F.desc("uncovered"), *map(F.asc, keys)]
    ranked = with_running_totals(
        uncovered, [], order, {"rows": F.lit(1), "cents": F.col("uncovered")}
    )
    return ranked.select(
        *keys,
        *[
            from_cents(name).alias(name)
            for name in ("refunded", "balance", "uncovered")
        ],
        F.col("rows_so_far").alias("rank"),
        (F.col("cents_so_far") / F.col("cents_total")).alias("share_so_far"),
    )


def find_refund_exceptions(refund_loads: DataFrame, payments: DataFrame) -> DataFrame:
    """Find registered refunds that don't reconcile with their original payment.

    Checks the latest version of each refund, if it references a payment and has a positive amount.
    ``reason`` is the first failed check: ``unknown_payment``, ``other_member``, ``before_payment``
    or ``exceeds_payment``. The last means ``returned``, the payment's cumulative refunds through
    that day, exceeds ``paid``. Refunds are aggregated by payment and day before the join to avoid
    skew from frequently referenced ids.
    """
    refunds = materialize(
        latest_per_key(refund_loads, "refund_id")
        .filter(F.col("original_txn_id").isNotNull() & (F.col("amount") > 0))
        .drop("load_time")
    )
    originals = payments.select("txn_id", "member_id", "txn_date", "amount")
    keys = ["original_txn_id", "refund_date"]
    running_window = Window.partitionBy("original_txn_id").orderBy("refund_date")
    balances = (
        refunds.groupBy(*keys)
        .agg(
            from_cents(F.sum(F.sum(to_cents("amount"))).over(running_window)).alias(
                "returned"
            )
        )
        .join(
            originals.toDF("original_txn_id", "payer", "paid_on", "paid"),
            "original_txn_id",
            "left",
        )
    )
    reason = (
        F.when(F.col("payer").isNull(), "unknown_payment")
        .when(F.col("payer") != F.col("member_id"), "other_member")
        .when(F.col("refund_date") < F.col("paid_on"), "before_payment")
        .when(F.col("returned") > zero_if_null("paid"), "exceeds_payment")
    )
    checked = lookup_join(refunds, balances, keys).withColumn("reason", reason)
    return checked.dropna(subset="reason").select(
        *refunds.columns, "reason", "paid", "returned"
    )
