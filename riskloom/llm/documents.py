"""Shared text operator helpers for passing texts to Python UDFs and joining the results back."""

from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.spans import CHUNK_BYTES, iter_chunks

# Ids may be null or duplicated, so the row key combines the id with a hash of the text.
ROW_KEY = ("doc_order", "text_hash")
MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def row_key() -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns. Documents with a null id sort last."""
    doc_order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return [
        column.alias(name)
        for name, column in zip(ROW_KEY, (doc_order, F.xxhash64("text")))
    ]


def make_temp_column_names(*names: str) -> list[str]:
    """Generate temporary column names that do not collide with the caller's columns."""
    suffix = uuid4().int
    return [f"{name}_{suffix}" for name in names]


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | None = None,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to size-bounded chunks of a string or array column (``text`` by default)."""

    @F.arrow_udf(return_type)
    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, size))

    return apply_to_chunks(document_text() if column is None else column)


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``findings`` to the documents and add or replace columns derived from them.

    ``findings`` must be unique on ``ROW_KEY`` and have one value column, which is passed to
    ``build_columns`` and is null for unmatched rows. The hash join streams the documents, so their
    texts are never sorted and are shuffled only if needed.
    """
    *join_keys, finding_col = make_temp_column_names(*ROW_KEY, "finding")
    keyed_docs = docs.withColumns(dict(zip(join_keys, row_key())))
    joined = keyed_docs.join(
        findings.toDF(*join_keys, finding_col).hint("shuffle_hash"), join_keys, "left"
    )
    return joined.withColumns(build_columns(F.col(finding_col))).drop(
        *join_keys, finding_col
    )
