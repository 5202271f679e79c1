"""Load job: copy Parquet datasets into warehouse tables with normalized column names."""

import logging
import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.columns import (
    create_literal_df,
    normalize_columns,
    union_with_label,
)
from riskloom.quality.profiles import describe_columns
from riskloom.storage.folders import resolve_read_path, replacement
from riskloom.storage.table import StoredTable

log = logging.getLogger(__name__)

WAREHOUSE_FORMAT = "warehouse"
CATALOG_FORMAT = "catalog"
FILE_FORMATS = ("parquet", "orc", "avro", "csv", "json", "xml")

REPORT_SCHEMA = (
    "column_name string, status string, position int, data_type string, "
    "row_count bigint, filled_rows bigint"
)


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one table."""

    table: str
    error: Exception | None = None

    @property
    def status(self) -> str:
        """The load status: SUCCESS or FAILED."""
        return "FAILED" if self.error else "SUCCESS"


class LoadFailed(RuntimeError):
    """Raised when any dataset fails to load in strict mode."""

    def __init__(self, results: Sequence[LoadResult]) -> None:
        super().__init__("; ".join(f"{r.table}: {r.error}" for r in results if r.error))
        self.results = results


def load_datasets(
    spark: SparkSession,
    datasets: Sequence[tuple[str, str]],
    target_format: str,
    target_options: Mapping[str, str],
    strict: bool = False,
) -> list[LoadResult]:
    """Overwrite a table for each ``(source_dir, table)`` pair in order, continuing on failure.

    The ``warehouse`` format writes stored tables under the ``path`` option, and file formats write
    plain directories there. The ``catalog`` format writes session catalog tables, such as
    ``stg.members``. In all three cases, a failed write leaves the existing table intact.
    Any other format is treated as a Spark data source with its own overwrite semantics. It receives
    the options, plus the table name as a subdirectory of ``path`` or, if unset, as ``dbtable``.

    With ``strict``, any failure raises ``LoadFailed`` after all datasets have been attempted, and
    no ``warehouse`` table is modified.
    """
    for _, table in datasets:
        if not re.fullmatch(r"\w[\w.]*", table):
            raise ValueError(
                f"a table name is made of letters, digits and dots: {table!r}"
            )
    stored_tables = {}
    if target_format == WAREHOUSE_FORMAT:
        root = target_options["path"]
        stored_tables = {
            table: StoredTable(spark, f"{root}/{table}") for _, table in datasets
        }

    def load_table(source_dir: str, table: str) -> LoadResult:
        try:
            df = normalize_columns(
                spark.read.parquet(resolve_read_path(spark, source_dir))
            )
            if stored_tables:
                stored_tables[table].replace(df)
            elif target_format == CATALOG_FORMAT:
                _replace_catalog_table(df, table, target_options)
            else:
                _export(df, table, target_format, target_options)
        except Exception as error:
            log.error("could not load %s into %s: %s", source_dir, table, error)
            return LoadResult(table, error)
        log.info("loaded %s into %s", source_dir, table)
        return LoadResult(table)

    with ExitStack() as commit_stack:
        if strict:
            for table in stored_tables.values():
                commit_stack.enter_context(table.held_back())
        results = [load_table(source_dir, table) for source_dir, table in datasets]
        if strict and any(result.error for result in results):
            raise LoadFailed(results)
    return results


def _replace_catalog_table(
    df: DataFrame, table: str, options: Mapping[str, str]
) -> None:
    """Write under a temporary name, then swap; keep the old table as ``<table>_superseded_*``."""
    spark, suffix = df.sparkSession, uuid4().hex[:12]
    df.write.options(**options).saveAsTable(f"{table}_draft_{suffix}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_superseded_{suffix}")
    spark.sql(f"ALTER TABLE {table}_draft_{suffix} RENAME TO {table}")


def _export(
    df: DataFrame, table: str, target_format: str, options: Mapping[str, str]
) -> None:
    writer = df.write.format(target_format).options(**options)
    if "path" not in options:
        writer.option("dbtable", table).mode("overwrite").save()
    elif target_format.lower() in FILE_FORMATS:
        with replacement(df.sparkSession, f"{options['path']}/{table}") as temp_path:
            writer.option("path", temp_path).save()
    else:
        writer.option("path", f"{options['path']}/{table}").mode("overwrite").save()


def describe_load(
    spark: SparkSession, path: str, results: Sequence[LoadResult]
) -> DataFrame:
    """Profile the columns of each table loaded under ``path``; failures get a status-only row."""

    def describe_result(result: LoadResult) -> DataFrame:
        status_df = create_literal_df(
            spark, [(None, result.status, None, None, None, None)], REPORT_SCHEMA
        )
        if result.error:
            return status_df
        column_stats = describe_columns(
            StoredTable(spark, f"{path}/{result.table}").read()
        )
        return column_stats.withColumn("status", F.lit(result.status)).select(
            *status_df.columns
        )

    return union_with_label(
        {result.table: describe_result(result) for result in results}, "table_name"
    )
