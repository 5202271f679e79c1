"""Helpers for writing plain data folders that any tool can read."""

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.storage.files import Files

SUPERSEDED_SUFFIX = "_superseded"


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a partitioned write produces few, evenly sized files per partition.

    A plain repartition would send a whole month to one task. With the rebalance hint, adaptive
    query execution splits large months and coalesces small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


@contextmanager
def replacement(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the context exits successfully.

    Spark's overwrite mode empties a folder before it writes, so a failure would lose the dataset.
    Here the previous contents are kept as a backup in a sibling ``_superseded`` folder.
    """
    parent, name = posixpath.split(folder)
    backup_path = f"{parent}/{SUPERSEDED_SUFFIX}/{name}-{uuid4().hex}"
    yield f"{backup_path}-draft"
    files = Files(spark)
    if files.exists(folder):
        files.move(folder, backup_path)
    try:
        files.move(f"{backup_path}-draft", folder)
    finally:
        if files.exists(backup_path) and not files.exists(folder):
            files.move(backup_path, folder)


def resolve_read_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or its backup if a ``replacement`` crashed between its two renames.

    In that case the backup is still current. It is identified by its leftover ``-draft`` sibling.
    """
    files, (parent, name) = Files(spark), posixpath.split(folder)
    backup_root = f"{parent}/{SUPERSEDED_SUFFIX}"
    if files.exists(folder) or not files.exists(backup_root):
        return folder
    mtimes = files.modification_times(backup_root)
    backup_pattern = re.compile(rf"{re.escape(name)}-[0-9a-f]+")
    interrupted = [
        entry
        for entry in mtimes
        if backup_pattern.fullmatch(entry) and f"{entry}-draft" in mtimes
    ]
    latest = max(interrupted, key=lambda entry: mtimes[f"{entry}-draft"], default=None)
    return f"{backup_root}/{latest}" if latest else folder


def list_stale_paths(spark: SparkSession, parent: str) -> list[str]:
    """List the backups and interrupted writes under ``parent`` that are no longer read."""
    paths = [
        f"{parent}/{path}"
        for path in Files(spark).find(parent, f"{SUPERSEDED_SUFFIX}/*")
    ]
    names = {
        posixpath.basename(path).removesuffix("-draft").rpartition("-")[0]
        for path in paths
    }
    active_paths = {resolve_read_path(spark, f"{parent}/{name}") for name in names}
    return [path for path in paths if path not in active_paths]


def overwrite_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> int:
    """Overwrite an entire Parquet folder and return the row count observed during the write."""
    observation = Observation()
    observed_df = rebalance_for_write(df, partition_by).observe(
        observation, F.count("*").alias("rows")
    )
    with replacement(df.sparkSession, folder) as staging_path:
        observed_df.write.partitionBy(*partition_by).parquet(staging_path)
        row_count = observation.get["rows"]
        if partition_by and row_count == 0:
            # An empty partitioned write produces no file from which readers could infer the schema.
            df.limit(0).write.mode("append").parquet(staging_path)
    return row_count
