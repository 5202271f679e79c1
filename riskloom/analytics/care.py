"""Care cost and utilization reports by provider, diagnosis and claim."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import flag
from riskloom.functions.dates import day_of, month_index, month_start
from riskloom.functions.money import from_cents, rounded_sum_or_zero, to_cents
from riskloom.functions.rules import DEFAULT_RULES, RiskRules, is_emergency
from riskloom.operators.graph import propagate_bipartite
from riskloom.operators.joins import KEY_COUNT_COLUMN, lookup_join, join_key_summary
from riskloom.operators.ranking import with_running_totals
from riskloom.storage.scratch import materialize

# Claim status values.
PAID = "Paid"
PENDING = "Pending"
DENIED = "Denied"


def build_provider_scorecard(
    claims: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate claims, members, billed and paid amounts, denials and emergencies per provider."""
    status = F.col("claim_status")
    denial_rate = F.try_divide(
        F.count_if(status == DENIED), F.count_if(status.isin(DENIED, PAID))
    )
    return claims.groupBy("provider").agg(
        F.count("*").alias("claims"),
        F.count_distinct("member_id").alias("members"),
        rounded_sum_or_zero("billed_amt").alias("total_billed"),
        rounded_sum_or_zero("paid_amt").alias("total_paid"),
        rounded_sum_or_zero(F.col("billed_amt") - F.col("paid_amt")).alias("total_gap"),
        denial_rate.alias("denial_rate"),
        (F.count_if(is_emergency()) / F.count("*")).alias("emergency_rate"),
        F.count_if(rules.is_high_cost()).alias("high_cost_claims"),
    )


def compute_diagnosis_cost_trend(claims: DataFrame) -> DataFrame:
    """Compute monthly billed cost per diagnosis, with YTD totals and MoM and YoY ratios."""
    monthly = claims.groupBy(
        "diagnosis", month_start("visit_date").alias("month_start")
    ).agg(
        F.count("*").alias("claims"), rounded_sum_or_zero("billed_amt").alias("billed")
    )
    diagnosis_window = Window.partitionBy("diagnosis").orderBy("month")
    ytd_window = Window.partitionBy("diagnosis", F.year("month_start")).orderBy("month")

    def growth_ratio(lag_months: int) -> Column:
        prior_billed = F.max("billed").over(
            diagnosis_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("billed", prior_billed)

    return (
        monthly.withColumn("month", month_index("month_start"))
        .withColumns({"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)})
        .select(
            *monthly.columns,
            from_cents(F.sum(to_cents("billed")).over(ytd_window)).alias(
                "billed_year_to_date"
            ),
            "month_ratio",
            "year_ratio",
        )
    )


def compute_cost_concentration(visits: DataFrame) -> DataFrame:
    """Rank members by total paid, descending, with cumulative shares of members and cost."""
    member_totals = (
        visits.filter(F.col("paid_amt") > 0)
        .groupBy("member_id")
        .agg(rounded_sum_or_zero("paid_amt").alias("total_paid"))
    )
    order_by = [F.desc("total_paid"), F.asc("member_id")]
    measures = {"members": F.lit(1), "cents": to_cents("total_paid")}
    return with_running_totals(member_totals, [], order_by, measures).select(
        "member_id",
        "total_paid",
        F.col("members_so_far").alias("position"),
        (F.col("members_so_far") / F.col("members_total")).alias("member_share"),
        F.try_divide("cents_so_far", "cents_total").alias("cost_share"),
    )


def emergency_revisits(visits: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each provider's emergency revisit rate and mean days from encounter to revisit."""
    member_days = visits.groupBy("member_id", "visit_date").agg(
        F.count("*").alias(KEY_COUNT_COLUMN),
        F.bool_or(is_emergency()).alias("had_emergency"),
    )
    date_desc_window = Window.partitionBy("member_id").orderBy(F.desc("visit_date"))
    next_emergency = F.min(F.when(F.col("had_emergency"), F.col("visit_date"))).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    revisit_gaps = member_days.select(
        "member_id",
        "visit_date",
        KEY_COUNT_COLUMN,
        F.datediff(next_emergency, "visit_date").alias("wait"),
    )

    encounters = visits.select("member_id", "visit_date", "provider")
    return (
        join_key_summary(
            encounters,
            revisit_gaps,
            ["member_id", "visit_date"],
            "left",
            F.col("wait") <= window_days,
        )
        .distinct()
        .groupBy("provider")
        .agg(
            F.count("*").alias("encounters"),
            F.count("wait").alias("revisits"),
            (F.count("wait") / F.count("*")).alias("revisit_rate"),
            F.avg("wait").alias("mean_days"),
        )
    )


def build_care_episodes(claims: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize claims by member and diagnosis, splitting episodes at gaps over ``max_gap_days``.

    Episode boundaries are computed on distinct visit dates, then joined back to the claims.
    """
    case_keys = ["member_id", "diagnosis"]
    diagnosed_claims = materialize(
        claims.filter(F.col("diagnosis").isNotNull()).select(
            *case_keys, "visit_date", "provider", "is_emergency", "billed_amt"
        )
    )
    case_window = Window.partitionBy(*case_keys).orderBy("visit_date")
    gap_days = F.datediff("visit_date", F.lag("visit_date").over(case_window))
    episode_start = F.when(
        gap_days.isNull() | (gap_days > max_gap_days), F.col("visit_date")
    )
    episode_lookup = (
        diagnosed_claims.select(*case_keys, "visit_date")
        .distinct()
        .withColumn("opened_on", episode_start)
        .select(
            *case_keys,
            "visit_date",
            F.max("opened_on").over(case_window).alias("start_date"),
        )
    )
    return (
        lookup_join(diagnosed_claims, episode_lookup, [*case_keys, "visit_date"])
        .groupBy(*case_keys, "start_date")
        .agg(
            F.max("visit_date").alias("end_date"),
            F.count("*").alias("claims"),
            F.count_distinct("provider").alias("providers"),
            F.count_if(is_emergency()).alias("emergencies"),
            rounded_sum_or_zero("billed_amt").alias("total_billed"),
        )
    )


def track_claim_settlement(visits: DataFrame) -> DataFrame:
    """Track each claim from its first pending load to the first later paid or denied load."""
    status = F.col("claim_status")
    latest_load_time = visits.agg(F.max("load_time")).scalar()
    claims = visits.filter(F.col("visit_id").isNotNull())
    pending = (
        claims.filter(status == PENDING)
        .groupBy("visit_id")
        .agg(F.min("load_time").alias("pending_since"))
    )
    decisions = claims.filter(status.isin(PAID, DENIED)).select(
        "visit_id", "load_time", status
    )
    settlements = (
        lookup_join(decisions, pending, ["visit_id"])
        .filter(F.col("load_time") > F.col("pending_since"))
        .groupBy("visit_id")
        .agg(
            F.min("load_time").alias("settled_at"),
            F.min(F.when(status == DENIED, F.col("load_time"))).alias("denied_at"),
        )
    )
    outcome = (
        F.when(F.col("settled_at").isNull(), "Open")
        .when(F.col("denied_at") == F.col("settled_at"), DENIED)
        .otherwise(PAID)
    )
    open_until = F.coalesce("settled_at", latest_load_time)
    return pending.join(settlements, "visit_id", "left").select(
        "visit_id",
        "pending_since",
        "settled_at",
        outcome.alias("outcome"),
        F.datediff(day_of(open_until), day_of("pending_since")).alias("days_open"),
    )


def find_diagnosis_pairs(visits: DataFrame, min_members: int = 5) -> DataFrame:
    """Return diagnosis pairs that co-occur in at least ``min_members`` members, with their lift.

    Three optimizations limit pair counting without changing the result. Diagnoses below minimum
    support are pruned. Members with identical diagnoses are collapsed into one weighted profile.
    The members with the most diagnoses (heavy hitters, such as pooled accounts) skip pair
    generation: they are too few to reach minimum support alone, so they are tracked in a bitmask
    per diagnosis and only counted toward pairs generated by other members.
    """
    member_diagnoses = materialize(
        visits.filter(F.col("diagnosis").isNotNull())
        .select("member_id", "diagnosis")
        .distinct()
    )
    diagnosis_counts = member_diagnoses.groupBy("member_id").count()
    heavy_members = diagnosis_counts.orderBy(F.desc("count"), "member_id").head(
        min(min_members - 1, 30)
    )
    heavy_conditions = [
        F.col("member_id") == member.member_id for member in heavy_members
    ]
    heavy_bit = sum(
        (flag(condition) * 2**i for i, condition in enumerate(heavy_conditions)),
        F.lit(0),
    )
    frequent_diagnoses = materialize(
        member_diagnoses.groupBy("diagnosis")
        .agg(F.count("*").alias("members"), F.bit_or(heavy_bit).alias("wide"))
        .filter(F.col("members") >= min_members)
    )
    pruned_diagnoses = lookup_join(
        member_diagnoses.filter(heavy_bit == 0),
        frequent_diagnoses,
        ["diagnosis"],
        "left_semi",
    )

    heavy_support = F.bit_count(F.col("wide_a").bitwiseAND(F.col("wide_b")))
    total_members = member_diagnoses.agg(F.count_distinct("member_id")).scalar()
    lift = (F.col("members_both") / F.col("members_a")) * (
        total_members / F.col("members_b")
    )
    return (
        _count_cooccurrences(pruned_diagnoses)
        .join(
            frequent_diagnoses.toDF("diagnosis_a", "members_a", "wide_a"), "diagnosis_a"
        )
        .join(
            frequent_diagnoses.toDF("diagnosis_b", "members_b", "wide_b"), "diagnosis_b"
        )
        .withColumn("members_both", F.col("together") + heavy_support)
        .filter(F.col("members_both") >= min_members)
        .select("diagnosis_a", "diagnosis_b", "members_both", "members_a", "members_b")
        .withColumn("lift", lift)
    )


def _count_cooccurrences(member_diagnoses: DataFrame) -> DataFrame:
    """Count the members with both diagnoses for each co-occurring pair."""
    profiles = (
        member_diagnoses.groupBy("member_id")
        .agg(F.sort_array(F.collect_list("diagnosis")).alias("profile"))
        .filter(F.size("profile") > 1)
        .groupBy("profile")
        .count()
    )
    remaining_diagnoses = F.slice("profile", F.col("index") + 2, F.size("profile"))
    return (
        profiles.select("*", F.posexplode("profile").alias("index", "diagnosis_a"))
        .select(
            "diagnosis_a", F.explode(remaining_diagnoses).alias("diagnosis_b"), "count"
        )
        .groupBy("diagnosis_a", "diagnosis_b")
        .agg(F.sum("count").alias("together"))
    )


def compute_provider_cost_index(visits: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each provider's ratio of actual to expected billing, adjusted for diagnosis mix.

    Diagnosis prices and provider indexes are fitted alternately on provider-diagnosis aggregates.
    """
    has_required_fields = F.col("provider").isNotNull() & F.col("diagnosis").isNotNull()
    provider_diagnosis_totals = materialize(
        visits.filter(has_required_fields & (F.col("billed_amt") > 0))
        .groupBy("provider", "diagnosis")
        .agg(F.count("*").alias("visits"), F.sum("billed_amt").alias("billed"))
    )
    factor = F.sum("billed") / F.sum(F.col("visits") * F.col("value"))
    steps = [("diagnosis", factor), ("provider", factor)]
    cost_indexes = propagate_bipartite(
        provider_diagnosis_totals, F.lit(1.0), steps, iterations
    )
    provider_totals = provider_diagnosis_totals.groupBy("provider").agg(
        F.sum("visits").alias("visits"), F.sum("billed").alias("total_billed")
    )
    return provider_totals.join(cost_indexes, "provider").select(
        *provider_totals.columns,
        (F.col("total_billed") / F.col("value")).alias("expected_billed"),
        F.col("value").alias("cost_index"),
    )
