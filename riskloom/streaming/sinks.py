"""Streaming sinks that write each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.storage.table import StoredTable


def append_to_folder(
    stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append to a Parquet folder through Spark's file sink, which logs the files of each batch."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return writer.options(path=folder, checkpointLocation=f"{folder}_checkpoint")


def update_table(
    stream: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``process_batch(batch, batch_id)`` for each batch not yet committed to the table.

    The callback must write this table last and pass the batch id to every write. Spark doesn't
    prune columns through ``foreachBatch``, so select only the columns that the callback uses.
    """

    def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # Stateful operators upstream commit their state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_if_uncommitted)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")
