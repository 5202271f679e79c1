"""Column and schema operators."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize a schema for loading: uppercase names, dots to underscores, NullType to string.

    Raises ValueError, listing the columns, if any names collide after normalization.
    """
    source_names = defaultdict(list)
    for name in df.columns:
        source_names[name.upper().replace(".", "_")].append(name)
    collisions = {
        name: sources for name, sources in source_names.items() if len(sources) > 1
    }
    if collisions:
        raise ValueError(f"column names become equal when normalized: {collisions}")

    renamed_df = df.toDF(*source_names)
    null_type_cols = [
        field.name for field in renamed_df.schema if field.dataType == NullType()
    ]
    return renamed_df.withColumns(
        {name: F.lit(None).cast("string") for name in null_type_cols}
    )


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase a warehouse table's column names to match those used by the models."""
    return df.toDF(*[name.lower() for name in df.columns])


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading ``label_col`` column.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small report DataFrame from literals in the plan, so no Python worker is needed."""
    row_type = StructType.fromDDL(schema)
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
