"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage.files import Files

log = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for the persistent output of a job with no configured location."""
    folder = f"{get_checkpoint_folder(spark)}/riskloom-output/{label}-{uuid4().hex}"
    log.info("storing %s in %s", label, folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return Files(spark).folder_until_exit(_scratch_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a shared Parquet table that is kept until the application exits.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the
    table has size statistics and supports column pruning, which benefits downstream joins.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on context exit so long-running streams don't leak files."""
    spark = rows.sparkSession
    with Files(spark).temporary_folder(_scratch_root(spark)) as folder:
        yield _write_and_read(rows, folder)


def _scratch_root(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark)}/riskloom-scratch"


def _write_and_read(rows: DataFrame, empty_folder: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
