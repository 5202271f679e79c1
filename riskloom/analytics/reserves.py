"""Estimates of incurred but not reported (IBNR) claim costs."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.dates import day_of, month_index, month_start
from riskloom.functions.money import to_cents
from riskloom.operators.dedupe import first_per_key
from riskloom.storage.scratch import materialize


def estimate_unreported_costs(visits: DataFrame, reporting_date: date) -> DataFrame:
    """Return the amount billed to date and a chain-ladder IBNR estimate per service month.

    Uses the first loaded version of each claim. Only calendar months that ended before
    ``reporting_date`` are included, and service months start at the month of the first load. Each
    age-to-age development factor is derived from all service months that have reached that age.
    """
    triangle = materialize(
        _build_development_triangle(visits, reporting_date.replace(day=1))
    )
    delay = F.col("delay")
    age = F.col("months_developed")
    cents = F.col("cents")
    totals = (
        triangle.filter(age > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), age)))
        .groupBy("step")
        .agg(
            F.sum(F.when(delay < F.col("step"), cents)).alias("before"),
            F.sum(F.when(delay <= F.col("step"), cents)).alias("after"),
        )
    )
    factors = [
        row.after / row.before if row.before else 1.0
        for row in sorted(totals.collect())
    ]
    ultimate_factors = F.lit(
        [float(math.prod(factors[i:])) for i in range(len(factors) + 1)]
    )

    billed = F.sum(cents) / 100
    return (
        triangle.groupBy("month_start", "months_developed")
        .agg(
            billed.alias("billed_so_far"),
            (billed * ultimate_factors[age]).alias("estimated_final"),
        )
        .withColumn("unreported", F.col("estimated_final") - F.col("billed_so_far"))
    )


def _build_development_triangle(visits: DataFrame, open_month: date) -> DataFrame:
    """Sum billed cents by service month and lag in months; the date range bounds the row count."""
    loaded = visits.filter(
        F.col("visit_id").isNotNull() & (day_of("load_time") < open_month)
    )
    first_month = loaded.agg(month_start(day_of(F.min("load_time")))).scalar()
    versions = loaded.select("visit_id", "visit_date", "billed_amt", "load_time")
    service_month = month_index("visit_date")
    return (
        first_per_key(versions, ["visit_id"], [F.asc("load_time")])
        .filter(
            (F.col("visit_date") >= first_month) & (F.col("visit_date") < open_month)
        )
        .groupBy(
            month_start("visit_date").alias("month_start"),
            (month_index(F.lit(open_month)) - 1 - service_month).alias(
                "months_developed"
            ),
            F.greatest(
                month_index(day_of("load_time")) - service_month, F.lit(0)
            ).alias("delay"),
        )
        .agg(zero_if_null(F.sum(to_cents("billed_amt"))).alias("cents"))
    )
