"""The cleaned zone: plain Parquet folders under ``<root>/cleaned/<Dataset>/``."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import Dataset
from riskloom.storage.folders import resolve_read_path, overwrite_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedZone:
    """The latest cleaned delivery: members unpartitioned, events partitioned by year and month."""

    spark: SparkSession
    root: str

    def folder(self, dataset: Dataset) -> str:
        """Return the path of a cleaned dataset."""
        return f"{self.root}/cleaned/{dataset.folder}"

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a cleaned dataset, inferring year and month through partition discovery."""
        return self.spark.read.parquet(
            resolve_read_path(self.spark, self.folder(dataset))
        )

    def publish(self, dataset: Dataset, df: DataFrame) -> int:
        """Overwrite a cleaned dataset, removing stale partitions, and return its row count."""
        row_count = overwrite_folder(df, self.folder(dataset), dataset.partition_by)
        log.info(
            "wrote %d cleaned %s to %s", row_count, dataset.name, self.folder(dataset)
        )
        return row_count
