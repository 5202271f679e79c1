"""Replay historical data through streaming jobs as a sequence of file deliveries."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.basic import flag
from riskloom.functions.dates import day_of
from riskloom.session import run_in_parallel, session_settings
from riskloom.storage.files import Files

NUM_DELIVERIES = 3

STREAM_SETTINGS = {
    # State grows with the number of members, so keep it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for a metric and costs a lookup per written row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job depends on a watermark, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Start queries from their checkpoints, process all available data, and stop them."""
    queries = []
    try:
        with session_settings(spark, STREAM_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_files(
    spark: SparkSession, staging_dir: str, landing_dir: str, *writers: DataStreamWriter
) -> None:
    """Move staged deliveries to the landing folder one at a time, running the jobs after each."""
    files = Files(spark)
    deliveries = files.find(staging_dir, "*")
    for delivery in deliveries:
        files.move(f"{staging_dir}/{delivery}", f"{landing_dir}/{delivery}")
        run_available_now(spark, *writers)
    if not deliveries:
        run_available_now(spark, *writers)


class Replay:
    """Replays tables into landing folders in time order, in deliveries of roughly equal size.

    Each table is passed with the name of its timestamp column. All tables share the same cutoff
    dates, and deliveries end at midnight so that a load is never split.
    """

    def __init__(
        self,
        folder: str,
        *tables: tuple[DataFrame, str],
        num_deliveries: int = NUM_DELIVERIES,
    ) -> None:
        self._spark = tables[0][0].sparkSession
        self._files = Files(self._spark)
        self._feeds = [f"{folder}/feed-{index}" for index in range(len(tables))]
        self._deliveries = num_deliveries
        cutoffs = _compute_cutoff_dates(tables, num_deliveries)
        jobs = [
            partial(self._prepare, df, time_column, cutoffs, feed)
            for (df, time_column), feed in zip(tables, self._feeds)
        ]
        self.streams: list[DataFrame] = run_in_parallel(self._spark, *jobs)

    def _prepare(
        self, df: DataFrame, time_column: str, cutoffs: Sequence[date], feed: str
    ) -> DataFrame:
        delivery_index = sum(
            (flag(day_of(time_column) > cutoff) for cutoff in cutoffs), F.lit(0)
        )
        staged = df.withColumn("delivery", delivery_index)
        staged.write.partitionBy("delivery").parquet(f"{feed}/waiting")
        # An empty file triggers a first batch, so jobs create their tables even with no history.
        df.limit(0).write.parquet(f"{feed}/landed/start")
        reader = self._spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{feed}/landed")

    def deliver(self, index: int) -> None:
        """Move the given delivery of each table to its landing folder."""
        for feed in self._feeds:
            partition_path = f"{feed}/waiting/delivery={index}"
            if self._files.exists(partition_path):
                self._files.move(partition_path, f"{feed}/landed/{index}")

    def run(self, *writers: DataStreamWriter) -> None:
        """Replay all deliveries in order, restarting the jobs for each one."""
        for index in range(self._deliveries):
            self.deliver(index)
            run_available_now(self._spark, *writers)


def _compute_cutoff_dates(
    tables: Sequence[tuple[DataFrame, str]], num_deliveries: int
) -> list[date]:
    """Return the end date of each delivery except the last. Collects only one row per day."""
    days = reduce(
        DataFrame.union, (df.select(day_of(time_column)) for df, time_column in tables)
    )
    daily_counts = sorted(days.toDF("day").dropna().groupBy("day").count().collect())
    total = sum(count for _, count in daily_counts)
    cumulative = 0
    cutoffs = []
    for day, count in daily_counts:
        cumulative += count
        if len(
            cutoffs
        ) < num_deliveries - 1 and cumulative * num_deliveries >= total * (
            len(cutoffs) + 1
        ):
            cutoffs.append(day)
    return cutoffs
