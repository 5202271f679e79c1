"""Cross-document line deduplication, backed by an LSM-style index of sorted runs.

A line's key is the line stripped of leading and trailing ASCII whitespace, with A-Z lowercased.
The index stores the 128-bit hash of every key seen so far in runs: Parquet tables bucketed and
sorted by that hash. Each batch's hashes are anti-joined against the runs with a sort-merge join
that neither shuffles nor sorts the runs, and the unmatched hashes become a new run. A full level is
compacted into one run of the next level, so the run count is logarithmic in the number of batches.
"""

from functools import reduce
from itertools import pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.documents import (
    MAX_DOC_ID,
    ROW_KEY,
    map_chunks,
    row_key,
    document_text,
    with_findings,
)
from riskloom.llm.spans import to_list_array
from riskloom.session import session_settings
from riskloom.storage.files import Files
from riskloom.storage.scratch import materialize, create_scratch_folder

MIN_KEY_LENGTH = 10
HASH_COLUMNS = ("high", "low")
SORTED_SCAN_SETTINGS = {
    # Spark uses a bucket's sort order only if this is enabled and the bucket is a single file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Otherwise a union of runs skips its repartition, and each run writes its own file per bucket.
    "spark.sql.unionOutputPartitioning": "false",
}


def dedup_lines(
    docs: DataFrame,
    num_batches: int = 4,
    min_length: int = MIN_KEY_LENGTH,
    with_counts: bool = True,
) -> DataFrame:
    """Deduplicate lines by key, keeping each only in the lowest-id document that contains it.

    The corpus is added to a new ``LineIndex`` in ``num_batches`` ascending id ranges; the batch
    count does not affect the result. Keys shorter than ``min_length`` code points are never
    dropped, nor are duplicates within the document that keeps the key.

    All rows are preserved. ``text`` is rewritten, and ``with_counts`` adds or replaces ``n_lines``
    (before deduplication) and ``n_dropped``. A null or empty text counts as one empty line and is
    unchanged; a text whose lines are all dropped becomes empty. Rows with the same id count as one
    document, as do rows with a null id, which sort last. Texts may have any length, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark))
    lines = _hash_lines(docs, min_length)
    quantiles = [batch / num_batches for batch in range(1, num_batches + 1)]
    boundaries = (
        lines.agg(F.percentile_approx("doc_order", quantiles, 100)).first()[0] or []
    )
    runs = []
    for lower, upper in pairwise([None, *sorted({*boundaries[:-1], MAX_DOC_ID})]):
        above_lower = F.lit(True) if lower is None else F.col("doc_order") > lower
        runs.append(
            index.admit(
                lines.filter(above_lower & (F.col("doc_order") <= upper)),
                f"up to {upper}",
            )
        )
    return _keep_first_occurrences(
        docs, lines, reduce(DataFrame.union, runs), with_counts
    )


class LineIndex:
    """An incremental index of line hashes, stored in a folder. Supports one writer at a time.

    ``buckets`` is fixed by the first batch and defaults to the session's shuffle partitions.
    ``fanout`` is the number of runs that fills a level. A batch is committed by its manifest, which
    is written last, so a failed batch leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("a level must hold at least 2 runs")
        self._spark = spark
        self._files = Files(spark)
        self._folder = folder
        self._fanout = fanout
        default_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = self._manifest("*").get("buckets", default_buckets)

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs, grouped by level from newest to oldest."""
        return self._manifest("*").get("levels", [[]])

    def add(
        self, docs: DataFrame, batch_name: str, min_length: int = MIN_KEY_LENGTH
    ) -> DataFrame:
        """Deduplicate a new batch's lines as in ``dedup_lines``; earlier batches take precedence.

        Idempotent for the same documents and ``batch_name``.
        """
        lines = _hash_lines(docs, min_length)
        return _keep_first_occurrences(
            docs, lines, self.admit(lines, batch_name), with_counts=True
        )

    def admit(self, lines: DataFrame, batch_name: str) -> DataFrame:
        """Store and return the hashes not yet indexed, each with its minimum ``doc_order``."""
        encoded_name = quote(batch_name, safe="")
        if not self._manifest(encoded_name):
            version = self._manifest("*").get("number", 0) + 1
            levels = self._compacted(self.levels)
            run = self._write(self.unseen(lines, levels))
            levels[0].append(run)
            manifest = {
                "number": version,
                "buckets": self._buckets,
                "levels": levels,
                "added": run,
            }
            self._files.write_json(
                f"{self._folder}/batches/{version:08}={encoded_name}.json", manifest
            )
        return self._read(self._manifest(encoded_name)["added"])

    def unseen(self, lines: DataFrame, levels: list[list[str]]) -> DataFrame:
        """Return the hashes absent from the given runs, each with its minimum ``doc_order``."""
        new_hashes = lines.groupBy(*HASH_COLUMNS).agg(
            F.min("doc_order").alias("doc_order")
        )
        new_hashes = new_hashes.repartition(self._buckets, *HASH_COLUMNS)
        for run in (run for level in levels for run in level):
            # Use an outer join so the anti-join is not pushed below the aggregation of hot keys.
            indexed = self._read(run).toDF(*HASH_COLUMNS, "holder").hint("merge")
            new_hashes = (
                new_hashes.join(indexed, list(HASH_COLUMNS), "left")
                .filter("holder IS NULL")
                .drop("holder")
            )
        return new_hashes

    def _manifest(self, name_pattern: str) -> dict:
        matches = self._files.find(f"{self._folder}/batches", f"*={name_pattern}.json")
        return (
            self._files.read_json(f"{self._folder}/batches/{matches[-1]}")
            if matches
            else {}
        )

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        newest_level, *older_levels = levels
        if len(newest_level) < self._fanout:
            return levels
        merged = reduce(DataFrame.union, map(self._read, newest_level)).repartition(
            self._buckets, *HASH_COLUMNS
        )
        next_level, *remaining_levels = older_levels or [[]]
        return [
            [],
            *self._compacted([[*next_level, self._write(merged)], *remaining_levels]),
        ]

    def _write(self, hashes: DataFrame) -> str:
        """Write hashes already partitioned by bucket as a new run, and return its name.

        The catalog entry is created only because bucketed writes require one.
        """
        run = f"line_run_{uuid4().hex}"
        writer = (
            hashes.write.format("parquet")
            .bucketBy(self._buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        with session_settings(self._spark, SORTED_SCAN_SETTINGS):
            writer.option("path", f"{self._folder}/runs/{run}").saveAsTable(run)
        self._spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str) -> DataFrame:
        """Read a run with its bucketing and sort order, which Spark only gets from a table.

        The table is external, so dropping it leaves the files in place.
        """
        table = f"line_run_{uuid4().hex}"
        columns = ", ".join(HASH_COLUMNS)
        self._spark.sql(
            f"""CREATE TABLE {table} (high BIGINT, low BIGINT, doc_order BIGINT) USING parquet
                CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self._buckets} BUCKETS
                LOCATION :folder""",
            {"folder": f"{self._folder}/runs/{run}"},
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, line number and hash of each line whose key meets ``min_length``."""

    def hash_chunk(texts: pa.Array) -> pa.Array:
        line_numbers, digests, bounds = [], [], [0]
        for text in texts.cast(pa.large_binary()).to_pylist():
            for line_number, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                    line_numbers.append(line_number)
                    digests.append(xxhash.xxh3_128_digest(key))
            bounds.append(len(line_numbers))
        hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        fields = [pa.array(line_numbers, pa.int32()), *map(pa.array, hash_halves)]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["line", *HASH_COLUMNS]), bounds
        )

    line_hashes = map_chunks(
        hash_chunk, "array<struct<line: int, high: bigint, low: bigint>>"
    )
    keyed_docs = docs.select(*row_key(), "text")
    return materialize(keyed_docs.select(*ROW_KEY, F.inline(line_hashes)))


def _keep_first_occurrences(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame, with_counts: bool
) -> DataFrame:
    """Remove from each text the ``lines`` whose hash first occurred in an earlier document."""
    duplicate_lines = (
        lines.join(first_occurrences, [*HASH_COLUMNS, "doc_order"], "left_anti")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line"))
    )

    def build_columns(dropped_indices: Column) -> dict[str, Column]:
        def remove_duplicates(text_lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), dropped_indices
            )
            return F.array_join(
                F.transform(kept_indices, lambda i: text_lines[i]), "\n"
            )

        text_lines = F.split(document_text(), "\n")
        # Bind the array as a lambda argument so the text is split once, not once per retained line.
        deduped_text = F.transform(F.array(text_lines), remove_duplicates)[0]
        text = F.when(dropped_indices.isNull(), F.col("text")).otherwise(deduped_text)
        counts = {
            "n_lines": F.size(text_lines).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast(
                "bigint"
            ),
        }
        return {"text": text, **(counts if with_counts else {})}

    return with_findings(docs, duplicate_lines, build_columns)
