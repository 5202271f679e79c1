"""SCD Type 2 history and change feeds that track attribute changes across loads.

Each load has at most one row per key, so the number of loads bounds every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.operators.merge import semi_join_on_key
from riskloom.storage.table import StoredTable


def apply_scd2_changes(
    history_table: StoredTable, loads_df: DataFrame, key: str, attributes: Sequence[str]
) -> None:
    """Apply loads to an SCD Type 2 table, creating it if needed.

    A row opens a new version, closing the previous one, if its attributes changed. Rows that aren't
    newer than their key's current version are ignored, so applying a load is idempotent. Only newly
    opened or closed versions are written.
    """
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy("valid_from")
    timeline_df = loads_df.filter(F.col(key).isNotNull()).select(
        key,
        F.lit(None).cast("int").alias("version"),
        *attributes,
        F.col("load_time").alias("valid_from"),
    )
    is_stored = F.col("version").isNotNull()
    if history_table.exists():
        current_df = semi_join_on_key(
            history_table.read().filter("is_current"), loads_df, key
        )
        current_valid_from = F.max(F.when(is_stored, F.col("valid_from"))).over(
            key_window
        )
        timeline_df = (
            timeline_df.unionByName(current_df.select(*timeline_df.columns))
            .withColumn("_since", current_valid_from)
            .filter(
                is_stored
                | F.col("_since").isNull()
                | (F.col("valid_from") > F.col("_since"))
            )
        )

    values = F.struct(*attributes)
    version_offset = zero_if_null(F.max("version").over(key_window) - 1)
    versions_df = (
        timeline_df.withColumn(
            "_opens", ~values.eqNullSafe(F.lag(values).over(ordered_window))
        )
        .filter("_opens")
        .withColumn("_number", version_offset + F.row_number().over(ordered_window))
        .withColumn("valid_to", F.lead("valid_from").over(ordered_window))
        .filter(~is_stored | F.col("valid_to").isNotNull())
        .select(
            key,
            F.col("_number").alias("version"),
            *attributes,
            "valid_from",
            "valid_to",
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
    history_table.upsert(versions_df, [key, "version"])


def build_change_feed(
    loads_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Emit an insert per new key and an update per changed attribute, with values as strings."""
    ordered_window = Window.partitionBy(key).orderBy("load_time")
    null_string = F.lit(None).cast("string")
    changed_df = (
        loads_df.filter(F.col(key).isNotNull())
        .select(key, "load_time", F.struct(*attributes).alias("new"))
        .withColumn("old", F.lag("new").over(ordered_window))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )
    insert = F.struct(
        null_string.alias("attribute"),
        F.lit("insert").alias("change_type"),
        null_string.alias("old_value"),
        null_string.alias("new_value"),
    )
    updates = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.lit("update").alias("change_type"),
            F.col("old")[attribute].cast("string").alias("old_value"),
            F.col("new")[attribute].cast("string").alias("new_value"),
        )
        for attribute in attributes
    ]
    changes = F.when(F.col("old").isNull(), F.array(insert)).otherwise(
        F.array(*updates)
    )
    is_changed = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return changed_df.select(key, "load_time", F.inline(changes)).filter(
        (F.col("change_type") == "insert") | is_changed
    )
