"""Point-in-time analysis of events against member history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.dates import day_of, month_index, month_start
from riskloom.functions.money import from_cents, to_cents
from riskloom.functions.rules import has_status
from riskloom.operators.as_of import as_of_join, forward_fill
from riskloom.operators.dedupe import first_per_key


def _get_period_end_versions(
    member_loads: DataFrame, period_col: str, period_start: Column, *attributes: str
) -> DataFrame:
    """Return the latest loaded row per member and period, omitting periods with no load."""
    versions = member_loads.filter(F.col("member_id").isNotNull())
    versions = versions.select(
        "member_id", period_start.alias(period_col), *attributes, "load_time"
    )
    return first_per_key(versions, ["member_id", period_col], [F.desc("load_time")])


def visits_as_of_member(visits: DataFrame, member_loads: DataFrame) -> DataFrame:
    """Join each visit row to the member's attributes as of the visit date, or nulls if unknown."""
    attributes = ("age", "gender", "income_bracket", "member_status")
    versions = _get_period_end_versions(
        member_loads, "visit_date", day_of("load_time"), *attributes
    )
    return as_of_join(
        visits.select("visit_id", "member_id", "visit_date", "billed_amt"),
        versions.withColumnRenamed("load_time", "member_load_time"),
        "member_id",
        "visit_date",
    )


def find_activity_outside_membership(
    member_loads: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate out-of-membership events (``before_join``, ``inactive``) by member and dataset."""
    daily = events.groupBy("member_id", "day", "dataset").agg(
        F.count("*").alias("rows"), F.sum(to_cents("amount")).alias("cents")
    )
    statuses = _get_period_end_versions(
        member_loads, "day", day_of("load_time"), "member_status"
    )
    latest_join_date = F.max_by("join_date", "load_time").alias("joined")
    join_dates = member_loads.groupBy("member_id").agg(latest_join_date)
    reason = F.when(F.col("day") < F.col("joined"), "before_join")
    return (
        forward_fill(daily, statuses, "member_id", "day")
        .join(join_dates, "member_id")
        .withColumn("reason", reason.when(has_status("inactive"), "inactive"))
        .filter(F.col("reason").isNotNull())
        .groupBy("member_id", "dataset", "reason")
        .agg(
            F.sum("rows").alias("row_count"),
            zero_if_null(from_cents(F.sum("cents"))).alias("total_amount"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def compute_cohort_activity(members: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort with a visit or payment, by months since joining."""
    cohort_members = members.filter(F.col("join_date").isNotNull()).select(
        "member_id", month_start("join_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_counts = (
        events.select("member_id", month_index("day").alias("month"))
        .distinct()
        .join(cohort_members, "member_id")
        .withColumn("months_since", F.col("month") - month_index("cohort_month"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_members"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("active_share"),
    )


def compute_cost_per_member_month(
    member_loads: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compute paid cost per enrolled member and visits per 1,000, by month and income bracket.

    A member counts as enrolled if active at month end. Members are aggregated by enrollment span
    before the spans are exploded into months, which avoids a member-by-month cross join.
    """
    load_month = month_start(day_of("load_time"))
    versions = _get_period_end_versions(
        member_loads, "month_start", load_month, "member_status", "income_bracket"
    )
    utilization = visits.groupBy(
        "member_id", month_start("visit_date").alias("month_start")
    ).agg(F.count("*").alias("visits"), F.sum(to_cents("paid_amt")).alias("cents"))
    group_keys = ["month_start", "income_bracket"]
    enrolled_utilization = (
        forward_fill(utilization, versions, "member_id", "month_start")
        .filter(has_status("active"))
        .groupBy(*group_keys)
        .agg(F.sum("visits").alias("visits"), (F.sum("cents") / 100).alias("paid"))
    )

    months = visits.select(month_start("visit_date").alias("month")).distinct()
    next_start = F.lead("month_start").over(
        Window.partitionBy("member_id").orderBy("month_start")
    )
    month = F.col("month_start")
    span_end = F.col("until")
    enrollment = (
        versions.withColumn("until", next_start)
        .filter(has_status("active"))
        .groupBy("income_bracket", month.alias("since"), "until")
        .count()
        .withColumn("months", months.agg(F.collect_list("month")).scalar())
        .withColumn("month_start", F.explode("months"))
        .filter((month >= F.col("since")) & (span_end.isNull() | (month < span_end)))
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("enrolled"))
    )

    visit_count = zero_if_null("visits")
    paid = zero_if_null("paid")
    return enrollment.join(enrolled_utilization, group_keys, "left").select(
        *group_keys,
        "enrolled",
        visit_count.alias("visits"),
        paid.alias("paid"),
        (paid / F.col("enrolled")).alias("paid_per_member"),
        (1000 * visit_count / F.col("enrolled")).alias("visits_per_1000"),
    )
