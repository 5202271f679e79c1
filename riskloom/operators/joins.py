"""Skew-aware many-to-one joins with size-based broadcasting and hot key salting."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.sizes import estimate_size_bytes
from riskloom.storage.scratch import materialize

# Maximum number of equal-sized splits used to detect skew; a key larger than one split is hot.
MAX_SALTS = 4096
# Hash buckets per split for counting keys. All keys in a hot bucket are salted, which grows the
# lookup table by at most 4 / BUCKETS_PER_SALT of its size.
BUCKETS_PER_SALT = 16

# The summary column holding each key's row count, and the minimum count for a potential hot key.
KEY_COUNT_COLUMN = "key_rows"
HOT_KEY_MIN_ROWS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def salts_per_key(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> Column | None:
    """Return an expression for the number of salts per key, or None if no key is hot.

    Scans the key columns once and shuffles only a fixed number of counters per task. Counts are
    exact, so no hot key is missed. If ``weight_col`` is set, each row counts as that many rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(4 * num_partitions, MAX_SALTS)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_SALT * num_splits))
    bucket_counts = dict(
        df.groupBy(bucket).agg(F.sum(weight_col or F.lit(1))).collect()
    )
    rows_per_split = sum(bucket_counts.values()) / num_splits
    hot_buckets = defaultdict(list)
    for bucket_id, count in sorted(bucket_counts.items()):
        if count > rows_per_split:
            hot_buckets[2 ** math.ceil(math.log2(count / rows_per_split))].append(
                bucket_id
            )
    if not hot_buckets:
        return None
    cases = [
        F.when(bucket.isin(ids), num_salts) for num_salts, ids in hot_buckets.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named keys, preserving the left column order. Nulls match if ``null_safe``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_salts: Column | None,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating only their lookup rows.

    The salt hashes a row's values with its input partition id. This spreads duplicate rows too,
    and a retried task assigns every row the same salt as before.
    """
    if num_salts is None:
        return equi_join(df, lookup_df, keys, how, null_safe)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return equi_join(salted_df, replicated_df, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key. Join key types must match.

    ``how`` is inner, left, left_semi or left_anti. The lookup is broadcast if it is small enough.
    Otherwise an extra scan of the keys in ``df`` detects hot keys, which are then salted.
    """
    if fits_broadcast(lookup_df):
        return equi_join(df, F.broadcast(lookup_df), keys, how, null_safe)
    return salted_join(df, lookup_df, keys, salts_per_key(df, keys), how, null_safe)


def join_key_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    wanted: Column | None = None,
) -> DataFrame:
    """Join ``df`` to its own summary like ``lookup_join``, optionally filtered by ``wanted``.

    The summary must have one row for every key, with its row count in ``KEY_COUNT_COLUMN``, so hot
    keys can be detected without rescanning ``df``. Potential hot keys are materialized even if
    ``wanted`` excludes them from the summary, since their rows would still skew the shuffle.
    """
    wanted = F.lit(True) if wanted is None else wanted
    if not fits_broadcast(summary_df.filter(wanted).drop(KEY_COUNT_COLUMN)):
        summary_df = materialize(
            summary_df.filter(wanted | (F.col(KEY_COUNT_COLUMN) >= HOT_KEY_MIN_ROWS))
        )
    lookup_df = summary_df.filter(wanted).drop(KEY_COUNT_COLUMN)
    if fits_broadcast(lookup_df):
        return equi_join(df, F.broadcast(lookup_df), keys, how)
    return salted_join(
        df, lookup_df, keys, salts_per_key(summary_df, keys, KEY_COUNT_COLUMN), how
    )


def single_pass_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``lookup_join`` but read ``df`` only once, for inputs that are expensive to scan.

    Relies on adaptive query execution to split skewed partitions. That only works if both sides
    are read directly from files and no aggregation on the same keys follows.
    """
    return equi_join(
        df,
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        keys,
        how,
    )
