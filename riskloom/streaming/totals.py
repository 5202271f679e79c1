"""Streaming aggregations that maintain stored totals without dropping late rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.basic import zero_if_null
from riskloom.functions.dates import day_of, month_start, week_start
from riskloom.functions.money import from_cents, rounded_sum_or_zero, to_cents
from riskloom.functions.rules import DEFAULT_RULES, RiskRules, is_emergency
from riskloom.operators.columns import union_with_label
from riskloom.sources.events import is_visit
from riskloom.sources.schemas import TRANSACTIONS, VISITS
from riskloom.storage.scratch import materialize
from riskloom.storage.table import StoredTable
from riskloom.streaming.sinks import append_to_folder, update_table

# Measured from the week's start, so its totals close seven days after it ends.
ALLOWED_LATENESS_DAYS = 14

# Input columns required by the visit cost and risk score aggregations.
COST_COLUMNS = ("member_id", "visit_date", "billed_amt", "is_emergency")
SCORED_VISIT_COLUMNS = ("member_id", "load_time", "billed_amt", "is_emergency")
SCORED_PAYMENT_COLUMNS = (
    "member_id",
    "load_time",
    "amount",
    "merchant",
    "is_international",
)


def visit_costs(
    visits: DataFrame,
    members: DataFrame,
    target: StoredTable,
    rules: RiskRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Incrementally aggregate visits into monthly totals by member gender and income bracket.

    Each batch is pre-aggregated by member and month before the join with ``members``, so a pooled
    account doesn't skew the join. ``billed_cents`` carries the unrounded sum between batches.
    ``members`` is materialized once, when the job is created.
    """
    members = materialize(members.select("member_id", "gender", "income_bracket"))
    group_keys = ["month_start", "gender", "income_bracket"]
    measures = {
        "visits": F.count("*"),
        "emergency_visits": F.count_if(is_emergency()),
        "high_cost_visits": F.count_if(rules.is_high_cost()),
        "billed_cents": zero_if_null(F.sum(to_cents("billed_amt"))),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        subtotals = (
            batch.groupBy("member_id", month_start("visit_date").alias("month_start"))
            .agg(*[measure.alias(name) for name, measure in measures.items()])
            .join(members, "member_id", "left")
            .select(*group_keys, *measures)
        )
        if target.exists():
            subtotals = target.read().select(*subtotals.columns).unionByName(subtotals)
        totals = subtotals.groupBy(*group_keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        target.replace(
            totals.withColumn("total_billed", from_cents("billed_cents")), batch_id
        )

    return update_table(visits.select(*COST_COLUMNS), target, process_batch)


def risk_scores(
    visits: DataFrame,
    payments: DataFrame,
    target: StoredTable,
    rules: RiskRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Maintain a running risk score per member, upserting only the members changed by a batch."""
    scored = {
        VISITS.name: visits.withColumn("points", rules.visit_points()),
        TRANSACTIONS.name: payments.withColumn("points", rules.payment_points()),
    }
    by_member = union_with_label(scored, "dataset").groupBy("member_id")
    running_totals = by_member.agg(
        F.count_if(is_visit()).alias("total_visits"),
        F.count_if(~is_visit()).alias("total_transactions"),
        F.sum("points").alias("risk_score"),
        F.max("load_time").alias("last_load_time"),
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        target.upsert(updates, ["member_id"], batch_id)

    return update_table(running_totals, target, process_batch).outputMode("update")


def weekly_spend(
    transactions: DataFrame,
    target: StoredTable,
    late_folder: str,
    rules: RiskRules = DEFAULT_RULES,
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Return writers for weekly totals per category and for rows loaded after their week closed.

    Lateness is based on each row's own load time. With a watermark on the payment date, a single
    far-future date would close every week.
    """
    week = week_start("txn_date")
    is_late = F.datediff(day_of("load_time"), week) >= ALLOWED_LATENESS_DAYS
    weekly_totals = transactions.groupBy(week.alias("week_start"), "category").agg(
        F.count_if(~is_late).alias("txn_rows"),
        F.count_if(~is_late & rules.is_large_payment()).alias("large_rows"),
        rounded_sum_or_zero(F.when(~is_late, F.col("amount"))).alias("total_amount"),
        F.count_if(is_late).alias("late_rows"),
    )
    return (
        update_table(weekly_totals, target, target.replace).outputMode("complete"),
        append_to_folder(transactions.filter(is_late), late_folder),
    )
