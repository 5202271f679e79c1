"""Load history audits: duplicate keys, referential integrity, merges, arrival lag and drift."""

from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import flag, zero_if_null
from riskloom.functions.dates import day_of, month_start, timestamp_literal
from riskloom.functions.money import rounded_sum_or_zero
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.columns import union_with_label
from riskloom.operators.joins import KEY_COUNT_COLUMN, lookup_join, join_key_summary
from riskloom.operators.merge import DEFAULT_HIGH_WATER_MARK
from riskloom.operators.ranking import with_cumulative_counts, quantile
from riskloom.sources.schemas import Dataset

# Bin edges for payment amounts. An amount equal to an edge falls into the upper bin.
AMOUNT_BIN_EDGES = (100, 500, 1000, 5000, 20000)


def duplicate_keys(loads: DataFrame, key: str) -> DataFrame:
    """Classify duplicate keys as ``repeated``, ``corrected`` or, within one load, ``conflict``.

    Only the key column is aggregated for all rows; full rows are compared only for duplicate keys.
    """
    keyed_rows = loads.filter(F.col(key).isNotNull())
    key_counts = keyed_rows.groupBy(key).agg(F.count("*").alias(KEY_COUNT_COLUMN))
    payload = F.struct(
        *[name for name in loads.columns if name not in (key, "load_time")]
    )
    versions_per_load = (
        join_key_summary(
            keyed_rows, key_counts, [key], "left_semi", F.col(KEY_COUNT_COLUMN) > 1
        )
        .groupBy(F.col(key).alias("key_id"), "load_time", payload.alias("version"))
        .count()
    )
    load_count = F.count_distinct("load_time")
    version_count = F.count_distinct("version")
    kind = F.when(F.count("*") > load_count, "conflict").when(
        version_count > 1, "corrected"
    )
    return versions_per_load.groupBy("key_id").agg(
        F.sum("count").alias("row_count"),
        load_count.alias("load_count"),
        version_count.alias("versions"),
        kind.otherwise("repeated").alias("kind"),
    )


def find_orphan_events(member_loads: DataFrame, events: DataFrame) -> DataFrame:
    """Count and total the events with a missing or late-arriving member, by dataset and member."""
    first_loads = member_loads.groupBy("member_id").agg(
        F.min("load_time").alias("member_arrived")
    )
    is_member_missing = F.col("member_arrived").isNull()
    event_rows = events.select("dataset", "member_id", "amount", "load_time")
    return (
        lookup_join(event_rows, first_loads, ["member_id"], "left")
        .filter(is_member_missing | (F.col("load_time") < F.col("member_arrived")))
        .groupBy("dataset", "member_id")
        .agg(
            F.count("*").alias("orphan_rows"),
            rounded_sum_or_zero("amount").alias("orphan_amount"),
            F.min("load_time").alias("first_orphan_time"),
            F.min("member_arrived").alias("member_arrived"),
        )
        .withColumn("status", F.when(is_member_missing, "missing").otherwise("late"))
    )


def audit_merges(loads: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Report each load's prior high-water mark, inserted and replaced keys, and target row count.

    The merges aren't replayed: a key is inserted by its first load and replaced by each later one.
    Both windows hold at most one row per load in each partition.
    """
    keys = {
        dataset.name: df.select(F.col(dataset.key).alias("key"), "load_time")
        for dataset, df in loads.items()
    }
    has_key = F.col("key").isNotNull()
    first_load = F.min("load_time").over(Window.partitionBy("dataset", "key"))
    load_stats = (
        union_with_label(keys, "dataset")
        .groupBy("dataset", "key", "load_time")
        .count()
        .withColumn("is_new", F.col("load_time") == first_load)
        .groupBy("dataset", "load_time")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(has_key, 0).otherwise(F.col("count"))).alias("null_key_rows"),
            F.count_if(has_key & F.col("is_new")).alias("inserted"),
            F.count_if(has_key & ~F.col("is_new")).alias("replaced"),
        )
    )

    window = Window.partitionBy("dataset").orderBy("load_time")
    merged_at = F.when(F.col("row_count") > F.col("null_key_rows"), F.col("load_time"))
    high_water_mark = F.max(merged_at).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return load_stats.select(
        "dataset",
        "load_time",
        F.coalesce(high_water_mark, timestamp_literal(DEFAULT_HIGH_WATER_MARK)).alias(
            "previous_mark"
        ),
        "row_count",
        "null_key_rows",
        "inserted",
        "replaced",
        F.sum("inserted").over(window).alias("target_rows"),
    )


def check_load_volumes(
    loads: Mapping[Dataset, DataFrame],
    as_of_date: date | None = None,
    lookback_days: int = 28,
    max_ratio: int = 3,
) -> DataFrame:
    """Compare each dataset's daily row count, from its first load on, with a rolling baseline.

    Each calendar extends through ``as_of_date``, by default the latest load date of any dataset,
    so that stalled feeds are detected. The baseline, ``usual_rows``, is the median row count of the
    days with loads in the preceding ``lookback_days``. A day is ``missing``, ``low`` or ``high`` by
    more than a factor of ``max_ratio``, or ``ok``. The windows operate on daily aggregates.
    """
    load_times = {dataset.name: df.select("load_time") for dataset, df in loads.items()}
    window = Window.partitionBy("dataset").orderBy("day")
    day = F.col("day")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    latest_load = F.max("day").over(Window.partitionBy())
    daily_counts = (
        union_with_label(load_times, "dataset")
        .groupBy("dataset", F.unix_date(day_of("load_time")).alias("day"))
        .count()
        .withColumn(
            "last_day", F.unix_date(F.lit(as_of_date)) if as_of_date else latest_load
        )
        .filter(day <= F.col("last_day"))
        .withColumn("until", F.coalesce(F.lead("day").over(window) - 1, "last_day"))
    )
    calendar = daily_counts.withColumn(
        "each_day", F.explode(F.sequence(day, "until"))
    ).select(
        "dataset",
        F.col("each_day").alias("day"),
        F.when(F.col("each_day") == day, F.col("count")).alias("count"),
    )
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * max_ratio < baseline, "low")
        .when(row_count > baseline * max_ratio, "high")
        .otherwise("ok")
    )
    return calendar.select(
        "dataset",
        F.date_from_unix_date("day").alias("load_date"),
        zero_if_null("count").alias("row_count"),
        F.percentile("count", 0.5)
        .over(window.rangeBetween(-lookback_days, -1))
        .alias("usual_rows"),
    ).withColumn("status", status)


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Summarize event-to-load lag in days by dataset and event month, with exact quantiles."""
    lag_counts = events.groupBy(
        "dataset",
        month_start("day").alias("month_start"),
        F.datediff(day_of("load_time"), "day").alias("lag"),
    ).agg(F.count("*").alias("rows"))
    lag = F.col("lag")
    group_cols = ["dataset", "month_start"]
    return (
        with_cumulative_counts(lag_counts, group_cols, "lag")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            zero_if_null(F.sum(F.when(lag > 1, F.col("rows")))).alias("late_rows"),
            zero_if_null(F.sum(F.when(lag < 0, F.col("rows")))).alias("future_rows"),
            quantile("lag", Fraction(1, 2)).alias("median_lag"),
            quantile("lag", Fraction(95, 100)).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def amount_drift(transactions: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of amounts per category.

    Bin counts use add-one smoothing so that an empty bin doesn't make the index infinite.
    """
    bins = range(len(AMOUNT_BIN_EDGES) + 1)
    bin_index = sum(flag(F.col("amount") >= edge) for edge in AMOUNT_BIN_EDGES)
    shares = [
        (F.count_if(F.col("band") == b) + 1) / (F.count("*") + len(bins)) for b in bins
    ]
    monthly_shares = (
        transactions.filter(F.col("amount").isNotNull())
        .withColumn("band", bin_index)
        .groupBy("category", month_start("txn_date").alias("month_start"))
        .agg(F.count("*").alias("row_count"), F.array(*shares).alias("shares"))
    )

    def psi_term(b: int) -> Column:
        current = F.col("shares")[b]
        previous = F.col("before.shares")[b]
        return (current - previous) * F.ln(current / previous)

    window = Window.partitionBy("category").orderBy("month_start")
    is_consecutive_month = F.add_months("before.month_start", 1) == F.col("month_start")
    drift = F.when(is_consecutive_month, sum(map(psi_term, bins)))
    return monthly_shares.withColumn(
        "before", F.lag(F.struct("month_start", "shares")).over(window)
    ).select("category", "month_start", "row_count", drift.alias("drift"))


def merchant_rule_gap(
    transactions: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Report merchants flagged during cleaning and the risk points missed by exact-match scoring."""
    missed_points = (
        F.col("txn_rows")
        * flag(~F.col("exact_match"))
        * rules.suspicious_merchant_points
    )
    return (
        transactions.filter(rules.has_suspicious_word())
        .groupBy("merchant")
        .agg(
            rules.is_suspicious_merchant().alias("exact_match"),
            F.count("*").alias("txn_rows"),
            F.count_distinct("member_id").alias("members"),
            rounded_sum_or_zero("amount").alias("total_amount"),
        )
        .withColumn("missed_points", missed_points)
    )
