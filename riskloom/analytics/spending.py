"""Member spending analytics: spend around emergencies, RFM segments and category mix."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import flag, zero_if_null
from riskloom.functions.money import from_cents, rounded_sum, to_cents
from riskloom.functions.rules import is_emergency
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import quantile, value_distribution
from riskloom.storage.scratch import materialize


def compute_spend_around_emergencies(
    visits: DataFrame, transactions: DataFrame, days: int = 30
) -> DataFrame:
    """Count and sum a member's payments in the ``days`` before and after each emergency date.

    Both tables are aggregated to one row per member and day, and range frames avoid a range join.
    """
    emergencies = visits.filter(is_emergency()).select(
        "member_id",
        F.unix_date("visit_date").alias("day"),
        F.lit(True).alias("emergency"),
    )
    payments = transactions.select(
        "member_id",
        F.unix_date("txn_date").alias("day"),
        F.lit(False).alias("emergency"),
        "amount",
    )
    daily_totals = (
        payments.unionByName(emergencies, allowMissingColumns=True)
        .groupBy("member_id", "day")
        .agg(
            F.bool_or("emergency").alias("had_emergency"),
            F.count_if(~F.col("emergency")).alias("txns"),
            F.sum(to_cents("amount")).alias("cents"),
        )
    )

    member_window = Window.partitionBy("member_id").orderBy("day")
    metrics = {}
    for period, frame in (("before", (-days, -1)), ("after", (1, days))):
        period_window = member_window.rangeBetween(*frame)
        metrics[f"txns_{period}"] = zero_if_null(F.sum("txns").over(period_window))
        metrics[f"spent_{period}"] = zero_if_null(
            from_cents(F.sum("cents").over(period_window))
        )
    return (
        daily_totals.withColumns(metrics)
        .filter("had_emergency")
        .select("member_id", F.date_from_unix_date("day").alias("visit_date"), *metrics)
    )


def assign_rfm_segments(transactions: DataFrame, reporting_date: date) -> DataFrame:
    """Score each paying member from 1 to 5 on recency, frequency and monetary value.

    Exact quintile boundaries for all three metrics are computed in one pass. Each score is one plus
    the number of boundaries exceeded, so ties share a score and member rows are never sorted.
    """
    rfm = materialize(
        transactions.filter(
            (F.col("txn_date") < reporting_date) & (F.col("amount") > 0)
        )
        .groupBy("member_id")
        .agg(
            F.datediff(F.lit(reporting_date), F.max("txn_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            rounded_sum("amount").alias("monetary"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = rfm.select(
        *[metric.cast("double").alias(name) for name, metric in metrics.items()]
    )
    quintiles = [quantile("merit", Fraction(i, 5)) for i in range(1, 5)]
    unpivoted = values.unpivot([], None, "score", "merit")
    distribution = value_distribution(unpivoted, ["score"], "merit")
    boundaries = dict(distribution.groupBy("score").agg(F.array(*quintiles)).collect())

    def compute_score(name: str) -> Column:
        return sum(
            (flag(metrics[name] > bound) for bound in boundaries.get(name, ())),
            F.lit(1),
        )

    scored = rfm.withColumns({name: compute_score(name) for name in metrics})
    return scored.withColumn("segment", F.concat_ws("", *metrics))


def compute_category_mix(members: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each member's share of spend by category, alongside their income bracket's share."""
    member_mix = materialize(
        transactions.filter(F.col("amount") > 0)
        .groupBy("member_id", "category")
        .agg(F.sum("amount").alias("spent"))
        .join(members.select("member_id", "income_bracket"), "member_id")
        .select(
            "member_id",
            "category",
            "income_bracket",
            "spent",
            _category_share("member_id", "share"),
        )
    )
    peer_mix = (
        member_mix.groupBy("income_bracket", "category")
        .agg(F.sum("spent").alias("spent"))
        .select(
            "income_bracket",
            "category",
            _category_share("income_bracket", "peer_share"),
        )
    )
    return lookup_join(
        member_mix,
        materialize(peer_mix),
        ["income_bracket", "category"],
        null_safe=True,
    )


def _category_share(partition_col: str, alias: str) -> Column:
    """Return a category's share of ``spent``; each window partition has one row per category."""
    return (
        F.col("spent") / F.sum("spent").over(Window.partitionBy(partition_col))
    ).alias(alias)
