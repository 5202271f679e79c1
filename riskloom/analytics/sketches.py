"""Single-pass approximate aggregations that shuffle mergeable sketches instead of raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import month_start
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.sources.events import is_visit

# 2**15 HyperLogLog registers give a standard error below 0.6%.
DISTINCT_SKETCH_BITS = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# A frequent item's count error is at most 3.5 / FREQUENT_ITEMS_TRACKED of the total row count.
FREQUENT_ITEMS_TRACKED = 4000
MERGE_GROUPS = 512


def estimate_active_members(transactions: DataFrame) -> DataFrame:
    """Estimate distinct members per category and month, with subtotals and a grand total."""
    sketches = transactions.groupBy(
        "category", month_start("txn_date").alias("month_start")
    ).agg(F.hll_sketch_agg("member_id", DISTINCT_SKETCH_BITS).alias("sketch"))
    levels = F.lit(["category_month", "category", "month", "all"])
    return (
        sketches.cube("category", "month_start")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"),
        )
        .select("level", "category", "month_start", "members")
    )


def estimate_cost_quantiles(
    events: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quantiles of billed amounts per diagnosis and payment amounts per category.

    ``threshold_share``, the share of high-cost bills or large payments, is exact.
    """
    threshold = F.when(is_visit(), rules.high_cost_bill).otherwise(rules.large_payment)
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(F.col("amount").isNotNull())
        .groupBy("dataset", F.col("topic").alias("group_name"))
        .agg(
            F.count("*").alias("value_count"),
            (F.count_if(F.col("amount") >= threshold) / F.count("*")).alias(
                "threshold_share"
            ),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find members and merchants whose estimated share of all rows is at least ``min_share``.

    The estimation error is within 0.1% of the total row count, so the default includes every item
    with at least 1% of the rows and excludes every item with less than 0.5%.
    """
    top_k = F.lit(int(1 / min_share) + 2)
    max_tracked = F.lit(FREQUENT_ITEMS_TRACKED)
    columns = {"member": "member_id", "merchant": "merchant"}

    def estimate_top_k(kind: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(kind), max_tracked)
        top_items = F.call_function("approx_top_k_estimate", merged, top_k)
        return top_items.cast(
            "array<struct<item: string, estimated_rows: bigint>>"
        ).alias(kind)

    # Merge sketches in two stages so that no single task receives one from every other task.
    sketches = transactions.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_tracked
            ).alias(kind)
            for kind, column in columns.items()
        ],
    )
    # Merging zero sketches raises an error; grouping by a constant yields no rows on empty input.
    global_group = sketches.groupBy(F.lit("all"))
    summary = global_group.agg(
        F.sum("rows").alias("total_rows"), *map(estimate_top_k, columns)
    )
    return (
        summary.unpivot("total_rows", list(columns), "kind", "items")
        .select("kind", F.inline("items"), "total_rows")
        .filter(F.col("item").isNotNull())
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )
