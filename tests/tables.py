"""Helpers for building small test tables and collecting results as Python values."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.storage.files import Files

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EVENT_DATE = date(2025, 3, 10)
LOAD_TIME = datetime(2025, 3, 11, 6)

OUTAGE_MESSAGE = "an outage made up for the test"


def day(offset_days: int) -> date:
    """Return ``EVENT_DATE`` offset by the given number of days."""
    return EVENT_DATE + timedelta(days=offset_days)


def load(offset_days: int) -> datetime:
    """Return ``LOAD_TIME`` offset by the given number of days."""
    return LOAD_TIME + timedelta(days=offset_days)


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts (missing columns become null)."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_data_folder(
    folder: Path, tables: Mapping[str, Iterable[tuple | dict]]
) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``root`` and return the root path."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    return str(root)


def member(member_id: int | None, load_time: datetime = LOAD_TIME, **values) -> dict:
    """Build a ``member_loads`` row, overriding the defaults with ``values``."""
    defaults = {
        "gender": "F",
        "member_status": "Active",
        "income_bracket": "Low",
        "join_date": EVENT_DATE,
    }
    return {"member_id": member_id, "load_time": load_time, **defaults, **values}


def visit(
    visit_id: int | None, member_id: int, load_time: datetime = LOAD_TIME, **values
) -> dict:
    """Build a ``visit_loads`` row, overriding the defaults with ``values``."""
    defaults = {"visit_date": EVENT_DATE, "is_emergency": 0}
    return {
        "visit_id": visit_id,
        "member_id": member_id,
        "load_time": load_time,
        **defaults,
        **values,
    }


def payment(
    txn_id: int | None, member_id: int, load_time: datetime = LOAD_TIME, **values
) -> dict:
    """Build a ``txn_loads`` row, overriding the defaults with ``values``."""
    defaults = {"txn_date": EVENT_DATE, "is_international": 0}
    return {
        "txn_id": txn_id,
        "member_id": member_id,
        "load_time": load_time,
        **defaults,
        **values,
    }


def with_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that makes the DataFrame's tasks fail at execution time."""
    return df.filter(F.assert_true(F.spark_partition_id() < 0, OUTAGE_MESSAGE).isNull())


@contextmanager
def failing_writes(table_path: str) -> Iterator[None]:
    """Fail every write to the given table after its data is written but before the commit."""
    original_write_json = Files.write_json

    def write_or_fail(files: Files, path: str, content: object) -> None:
        if path.startswith(f"{table_path}/"):
            raise OSError(OUTAGE_MESSAGE)
        original_write_json(files, path, content)

    with patch.object(Files, "write_json", write_or_fail):
        yield


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
