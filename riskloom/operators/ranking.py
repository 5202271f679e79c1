"""Exact running totals, ranks and quantiles over groups of any size.

A window processes each group in a single task, or the whole table if it has no partition keys. To
avoid this, rows are range-partitioned into evenly sized slices. Windows run within each slice, and
only the per-slice subtotals are combined to compute each slice's offset.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.operators.joins import equi_join
from riskloom.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running total ``<name>_so_far`` and group sum ``<name>_total``.

    ``order_by`` must uniquely order the rows within a group. Null keys form their own group, and
    with no keys the whole table is a single group.
    """
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not keys:
        sliced_df = sliced_df.withColumn("_group", F.lit(0))
        keys = ["_group"]
    # Range boundaries come from a random sample, so materialize to compute them only once.
    sliced_df = materialize(sliced_df)

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*[F.sum(measure).alias(f"_{name}") for name, measure in measures.items()])
        .select(
            *keys,
            "_slice",
            *[
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_offset")
                for name in measures
            ],
            *[
                F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    slice_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    return equi_join(
        sliced_df, offsets_df, [*keys, "_slice"], "inner", null_safe=True
    ).select(
        *df.columns,
        *[
            (
                zero_if_null(f"_{name}_offset")
                + zero_if_null(F.sum(measure).over(slice_window))
            ).alias(f"{name}_so_far")
            for name, measure in measures.items()
        ],
        *[f"{name}_total" for name in measures],
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count ``rows`` per group and value, adding ascending ``rows_so_far`` and ``rows_total``."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    return with_running_totals(
        counts_df, keys, [F.asc(value_col)], {"rows": F.col("rows")}
    )


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a ``value_distribution`` from pre-aggregated ``rows`` counts of low-cardinality values.

    With few distinct values per group, such as integer days or points, a plain window is cheaper.
    """
    group_window = Window.partitionBy(*keys)
    row_count = F.sum("rows")
    return counts_df.withColumns(
        {
            "rows_so_far": row_count.over(group_window.orderBy(value_col)),
            "rows_total": row_count.over(group_window),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a ``value_distribution`` to the value at a 1-based position."""
    return F.min(F.when(F.col("rows_so_far") >= position, F.col(value_col)))


def quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate a ``value_distribution`` to the nearest-rank quantile, at position ceil(n * q)."""
    reaches_rank = (
        F.col("rows_so_far") * q.denominator >= F.col("rows_total") * q.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate a ``value_distribution`` to its median, averaging the middle two if n is even."""
    return (
        quantile(value_col, Fraction(1, 2))
        + value_at(value_col, F.expr("rows_total div 2 + 1"))
    ) / 2
