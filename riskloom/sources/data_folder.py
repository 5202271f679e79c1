"""Readers for the input tables of the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.dedupe import get_latest_member_rows, latest_per_key
from riskloom.sources.events import member_events
from riskloom.sources.raw_zone import MAX_FILE_AGE
from riskloom.sources.schemas import (
    MEMBERS,
    TABLE_SCHEMAS,
    TRANSACTIONS,
    VISITS,
    Dataset,
)

# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class DataFolder:
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        """Read a table with its predefined schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )

    def stream(self, table: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Read a table's directory as a file stream; ``batch_bytes=None`` removes the batch limit."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.option("maxFileAge", MAX_FILE_AGE).parquet(
            f"{self.path}/{table}.parquet"
        )

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read the raw rows of one dataset in a delivery."""
        return self.read(f"raw_{dataset.name}")

    @property
    def raw_lines(self) -> DataFrame:
        """The text of a delivery's CSV files, one row per line."""
        return self.read("raw_lines")

    @property
    def member_loads(self) -> DataFrame:
        """The full member load history."""
        return self.read("member_loads")

    @property
    def visit_loads(self) -> DataFrame:
        """The full visit load history, including duplicates and corrections."""
        return self.read("visit_loads")

    @property
    def txn_loads(self) -> DataFrame:
        """The full transaction load history, including duplicates and corrections."""
        return self.read("txn_loads")

    @property
    def fraud_reviews(self) -> DataFrame:
        """Fraud review outcomes for a subset of payments."""
        return self.read("fraud_reviews")

    @property
    def refund_loads(self) -> DataFrame:
        """The full merchant refund load history, including duplicates and corrections."""
        return self.read("refund_loads")

    @property
    def loads(self) -> dict[Dataset, DataFrame]:
        """The three load histories used as sources for a model build, keyed by dataset."""
        return {
            MEMBERS: self.member_loads,
            VISITS: self.visit_loads,
            TRANSACTIONS: self.txn_loads,
        }

    @property
    def events(self) -> DataFrame:
        """The visit and transaction load histories, combined by ``member_events``."""
        return member_events(self.visit_loads, self.txn_loads)

    @property
    def members(self) -> DataFrame:
        """The latest record for each member."""
        return get_latest_member_rows(self.member_loads)

    @property
    def member_ids(self) -> DataFrame:
        """Distinct non-null member ids; cheaper than ``members`` when no attributes are needed."""
        return (
            self.member_loads.select("member_id")
            .filter("member_id IS NOT NULL")
            .distinct()
        )

    def claims(self, through: str | None = None) -> DataFrame:
        """Return the latest record per visit, optionally only the columns up to ``through``."""
        return latest_per_key(self.visit_loads, VISITS.key, through=through)

    def payments(self, through: str | None = None) -> DataFrame:
        """Return the latest record per transaction, optionally only the columns up to ``through``."""
        return latest_per_key(self.txn_loads, TRANSACTIONS.key, through=through)
