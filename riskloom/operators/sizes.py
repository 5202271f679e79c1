"""Size and partition count estimates from plan statistics, without running a Spark job."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_partition_count(df: DataFrame, min_partition_bytes: int) -> int:
    """Estimate a ``coalesce`` target that gives partitions of at least ``min_partition_bytes``."""
    return min(max(estimate_size_bytes(df) // min_partition_bytes, 1), 2**31 - 1)
