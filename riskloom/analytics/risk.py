"""Risk score trends and population distributions."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.dates import month_index, month_start
from riskloom.functions.money import rounded_sum_or_zero
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.dedupe import first_per_key, latest_per_key, top_per_key
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import (
    with_cumulative_counts,
    median,
    value_distribution,
)
from riskloom.sources.events import is_visit, member_events
from riskloom.storage.scratch import materialize


def with_risk_scores(members: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``risk_score``, ``visit_points`` and ``payment_points`` columns for each member."""
    points = (
        events.filter(F.col("points") != 0)
        .groupBy("member_id")
        .agg(
            F.sum(F.when(is_visit(), F.col("points"))).alias("visit_points"),
            F.sum(F.when(~is_visit(), F.col("points"))).alias("payment_points"),
        )
    )
    visit_points = zero_if_null("visit_points")
    payment_points = zero_if_null("payment_points")
    return members.join(points, "member_id", "left").select(
        *members.columns,
        (visit_points + payment_points).alias("risk_score"),
        visit_points.alias("visit_points"),
        payment_points.alias("payment_points"),
    )


def compute_exact_scores(
    member_ids: DataFrame,
    visits: DataFrame,
    transactions: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each member's standard score with one based on deduplicated visits and payments.

    The standard score includes duplicate rows and superseded versions. Rows with a null id can't
    be deduplicated, so they count toward both scores.
    """

    def deduplicate(df: DataFrame, key: str) -> DataFrame:
        return latest_per_key(df, key).unionByName(df.filter(F.col(key).isNull()))

    events = member_events(
        deduplicate(visits, "visit_id"), deduplicate(transactions, "txn_id"), rules
    )
    points = events.groupBy("member_id").agg(F.sum("points").alias("points"))
    return (
        with_risk_scores(member_ids, member_events(visits, transactions, rules))
        .join(points, "member_id", "left")
        .select("member_id", "risk_score", zero_if_null("points").alias("exact_score"))
        .withColumn("surplus_points", F.col("risk_score") - F.col("exact_score"))
    )


def build_score_ledger(
    visits: DataFrame, transactions: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return point changes by cause for each member and load, with the running ``risk_score``.

    Every visit row counts. Payments are deduplicated to one version per load: the first version
    adds new points, later versions correct them, and a change of member id transfers them to the
    new member. Partition sizes in both windows are bounded by the number of loads.
    """
    causes = ["visit_points", "new_txn_points", "corrected_points", "moved_points"]
    txns_with_id = transactions.filter(F.col("txn_id").isNotNull())
    previous = F.lag(F.struct("member_id", "points")).over(
        Window.partitionBy("txn_id").orderBy("load_time")
    )
    versions = (
        first_per_key(txns_with_id, ["txn_id", "load_time"])
        .withColumn("points", rules.payment_points())
        .select("member_id", "load_time", "points", previous.alias("before"))
    )

    member_id = F.col("member_id")
    points = F.col("points")
    previous = F.col("before")

    def build_entry(cause: str, entry_member_id: Column, delta: Column) -> Column:
        schema = "struct<member_id: bigint, cause: string, points: bigint>"
        return F.struct(entry_member_id, F.lit(cause), delta).cast(schema)

    transfer_legs = (member_id, points), (previous.member_id, -previous.points)
    transfer_entries = [build_entry("moved_points", *leg) for leg in transfer_legs]
    txn_entries = (
        F.when(
            previous.isNull(), F.array(build_entry("new_txn_points", member_id, points))
        )
        .when(previous.member_id != member_id, F.array(*transfer_entries))
        .otherwise(
            F.array(
                build_entry("corrected_points", member_id, points - previous.points)
            )
        )
    )
    visit_entries = F.array(
        build_entry("visit_points", member_id, rules.visit_points())
    )
    running_window = Window.partitionBy("member_id").orderBy("load_time")
    return (
        versions.select("load_time", F.inline(txn_entries))
        .union(visits.select("load_time", F.inline(visit_entries)))
        .filter(points != 0)
        .groupBy("member_id", "load_time")
        .agg(
            *[
                zero_if_null(F.sum(F.when(F.col("cause") == c, points))).alias(c)
                for c in causes
            ]
        )
        .filter(" OR ".join(f"{cause} != 0" for cause in causes))
        .withColumn("risk_score", F.sum(sum(map(F.col, causes))).over(running_window))
    )


def compute_trailing_scores(events: DataFrame, months: int = 12) -> DataFrame:
    """Compute monthly, trailing and cumulative points per member and active calendar month."""
    monthly = events.groupBy("member_id", month_start("day").alias("month_start")).agg(
        F.sum("points").alias("month_points")
    )
    member_window = Window.partitionBy("member_id").orderBy("month")
    points = F.sum("month_points")
    return monthly.withColumn("month", month_index("month_start")).select(
        *monthly.columns,
        points.over(member_window.rangeBetween(1 - months, 0)).alias("trailing_score"),
        points.over(member_window).alias("cumulative_score"),
    )


def count_level_transitions(
    member_ids: DataFrame, events: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Count member transitions between risk levels across consecutive calendar years.

    Each year's level is based on total spend and distinct visit count. Every member is counted for
    each pair of consecutive years present in ``events``, even if they had no activity in them.
    """
    yearly = events.groupBy("member_id", F.year("day").alias("year")).agg(
        rounded_sum_or_zero(F.when(~is_visit(), F.col("amount"))).alias("spent"),
        F.count_distinct(F.when(is_visit(), F.col("event_id"))).alias("visits"),
    )
    year_and_level = F.struct("year", rules.level("spent", "visits"))
    levels = yearly.groupBy("member_id").agg(
        F.map_from_entries(F.collect_list(year_and_level)).alias("levels")
    )
    years = events.select(F.year("day").alias("year")).distinct()
    from_years = F.array_intersect(
        F.collect_set("year"), F.collect_set(F.col("year") - 1)
    )

    default_level = rules.level(F.lit(0), F.lit(0))
    from_level = F.coalesce(F.try_element_at("levels", "from_year"), default_level)
    to_level = F.coalesce(
        F.try_element_at("levels", F.col("from_year") + 1), default_level
    )
    from_level_total = F.sum("members").over(
        Window.partitionBy("from_year", "from_level")
    )
    return (
        member_ids.join(levels, "member_id", "left")
        .withColumn("from_years", years.agg(from_years).scalar())
        .withColumn("from_year", F.explode("from_years"))
        .groupBy(
            "from_year", from_level.alias("from_level"), to_level.alias("to_level")
        )
        .agg(F.count("*").alias("members"))
        .withColumn("share", F.col("members") / from_level_total)
    )


def get_top_members_by_city(
    members: DataFrame, events: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the highest-scoring members in each city, breaking ties by lowest member id."""
    scored = with_risk_scores(members.select("member_id", "city"), events)
    order = [F.desc("risk_score"), F.asc("member_id")]
    return top_per_key(scored, ["city"], order, limit, "position").select(
        "city", "position", "member_id", "risk_score", "visit_points", "payment_points"
    )


def compute_score_percentiles(member_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each member's exact rank, percentile and decile, sorting only the distinct scores."""
    scored = materialize(
        with_risk_scores(member_ids, events).select("member_id", "risk_score")
    )
    total_count = F.col("rows_total")
    lower_count = F.col("rows_so_far") - F.col("rows")
    score_ranks = value_distribution(scored, [], "risk_score").select(
        "risk_score",
        (total_count - F.col("rows_so_far") + 1).alias("risk_rank"),
        (100 * lower_count / total_count).alias("percentile"),
        (F.floor(10 * lower_count / total_count) + 1).cast("int").alias("decile"),
    )
    return lookup_join(scored, score_ranks, ["risk_score"])


def build_cohort_cube(members: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the member count and mean, exact median and maximum score per cohort.

    Includes every grouping set of gender, income bracket and age band. Null marks a rolled-up
    dimension.
    """
    age = F.col("age")
    age_band = (
        F.when(age < 40, "under_40")
        .when(age < 65, "40_to_64")
        .when(age >= 65, "65_plus")
        .otherwise("unknown")
    )
    dimensions = ["gender", "income_bracket", "age_band"]
    counts = (
        with_risk_scores(members.withColumn("age_band", age_band), events)
        .groupBy(*dimensions, "risk_score")
        .count()
    )
    grouping_sets = [
        [*subset, "risk_score"]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cohorts = counts.groupingSets(grouping_sets, *dimensions, "risk_score").agg(
        F.sum("count").alias("rows")
    )
    return (
        with_cumulative_counts(cohorts, dimensions, "risk_score")
        .groupBy(*dimensions)
        .agg(
            F.sum("rows").alias("members"),
            (F.sum(F.col("risk_score") * F.col("rows")) / F.sum("rows")).alias(
                "mean_score"
            ),
            median("risk_score").alias("median_score"),
            F.max("risk_score").alias("max_score"),
        )
    )


def compute_person_scores(member_clusters: DataFrame, events: DataFrame) -> DataFrame:
    """Sum risk scores across all member ids of each ``person_id``.

    ``hidden_points`` is the combined score minus the highest score of any single member id.
    """
    return (
        with_risk_scores(member_clusters, events)
        .groupBy("person_id")
        .agg(
            F.count("*").alias("records"),
            F.sum("risk_score").alias("risk_score"),
            F.max("risk_score").alias("highest_record_score"),
        )
        .withColumn(
            "hidden_points", F.col("risk_score") - F.col("highest_record_score")
        )
    )
