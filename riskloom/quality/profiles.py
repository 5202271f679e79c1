"""Column profiling for typed tables and raw deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.money import money_sum
from riskloom.operators.columns import create_literal_df


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count and sum (ints and doubles) in one scan."""
    column_stats = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        total = (
            zero_if_null(money_sum(name))
            if data_type in ("int", "double")
            else F.lit(None)
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(name).alias("filled_rows"),
                total.cast("double").alias("total"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each column's missing values, padding, cardinality, maximum length and mode.

    All statistics are exact, and the table is scanned once. Values are pre-aggregated before the
    shuffle, so a column with a single dominant value is the cheapest case.
    """
    string_df = raw_df.select(*[F.col(name).cast("string") for name in raw_df.columns])
    unpivoted = string_df.unpivot([], raw_df.columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    # Zero-count placeholder rows ensure that every column is profiled, even in an empty table.
    placeholders = create_literal_df(
        raw_df.sparkSession,
        [(name, None, 0) for name in raw_df.columns],
        "column_name string, value string, rows bigint",
    )

    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("rows")).alias("rank"), value))
    )
    return (
        value_counts.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )
