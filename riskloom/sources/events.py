"""A unified event table over visits and transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.columns import union_with_label
from riskloom.sources.schemas import TRANSACTIONS, VISITS


def member_events(
    visits: DataFrame, transactions: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Union batch or streaming visits and transactions into a common event schema.

    The columns are ``dataset``, ``event_id``, ``member_id``, ``day``, ``topic`` (the diagnosis or
    the spending category), ``amount`` (billed or paid), the risk ``points`` and ``load_time``.
    Column pruning ensures that Spark reads only the source columns needed downstream.
    """
    return union_with_label(
        {
            VISITS.name: visits.select(
                F.col("visit_id").alias("event_id"),
                "member_id",
                F.col("visit_date").alias("day"),
                F.col("diagnosis").alias("topic"),
                F.col("billed_amt").alias("amount"),
                rules.visit_points().alias("points"),
                "load_time",
            ),
            TRANSACTIONS.name: transactions.select(
                F.col("txn_id").alias("event_id"),
                "member_id",
                F.col("txn_date").alias("day"),
                F.col("category").alias("topic"),
                "amount",
                rules.payment_points().alias("points"),
                "load_time",
            ),
        },
        "dataset",
    )


def is_visit() -> Column:
    """Return a predicate that matches the visit rows of ``member_events``."""
    return F.col("dataset") == VISITS.name
