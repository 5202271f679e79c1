"""The raw zone: delivered CSV files under ``<root>/raw/<Dataset>/``, and restored archives.

Files are read as text and parsed here, because Spark's CSV reader fails on very wide lines and
drops lines that contain only tabs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StructType

from riskloom.operators.columns import union_with_label
from riskloom.sources.schemas import DATASETS, Dataset
from riskloom.storage.files import Files

# By default, a file stream silently skips files over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

# Spark ignores file names that start with an underscore or a dot, and can't open those with a colon.
UNREADABLE_FILES_GLOB = "{_*,.*,*:*,}.csv"

LINES_PER_CHUNK = 1_000_000
RESTORED_LINES_SCHEMA = "value string, lot int, name string, piece bigint"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a field and its trailing comma. Quoted fields may contain commas and doubled quotes.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


class UnreadableFiles(RuntimeError):
    """Raised when delivered files have names that Spark would skip or fail to open."""


def is_blank_line() -> Column:
    """Return a predicate that is true when ``line_text`` is empty or only spaces."""
    return F.trim("line_text") == ""


@dataclass(frozen=True)
class RawZone:
    """Reads the top-level ``*.csv`` files in a dataset's folder, along with its restored files.

    Fields are mapped by position and each file's header is skipped without validation. Short lines
    are padded with nulls, extra fields are dropped and malformed lines never fail the read.
    """

    spark: SparkSession
    root: str

    def folder(self, dataset: Dataset) -> str:
        """Return the landing folder for a dataset's files."""
        return f"{self.root}/raw/{dataset.folder}"

    def restored_folder(self, dataset: Dataset) -> str:
        """Return the folder where ``restore`` writes a dataset's files."""
        return f"{self.root}/raw/restored/dataset={dataset.folder}"

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's raw records, with each row's source file in ``file_path``.

        A folder without CSV files is an empty delivery. A missing folder is an error, and so is a
        delivered file whose name matches ``UNREADABLE_FILES_GLOB``.
        """
        return self._cells(dataset, self.spark.read, self.spark.read)

    def read_all(self) -> DataFrame:
        """Read and union all three datasets, filling missing columns with nulls."""
        return union_with_label(
            {dataset.name: self.read(dataset) for dataset in DATASETS}, "dataset"
        )

    def stream(self, dataset: Dataset, files_per_batch: int = 10_000) -> DataFrame:
        """Stream a dataset's raw records as files arrive. No file is split across micro-batches."""
        landing_reader = self.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        )
        readers = [
            r.option("maxFileAge", MAX_FILE_AGE)
            for r in (landing_reader, self.spark.readStream)
        ]
        return self._cells(dataset, *readers).drop("file_path")

    def restore(
        self, lines: DataFrame, lines_per_piece: int = LINES_PER_CHUNK, lots: int = 1
    ) -> None:
        """Restore an archive of lines (``file_path``, ``line_no``, ``line_text``) to files.

        Tasks write the final layout directly. Each file becomes a ``name=<escaped name>`` partition,
        which preserves any name and prevents path traversal. Its first chunk (``piece=0``) ends with
        the header, and each later chunk has at most ``lines_per_piece`` lines. Files are
        hash-partitioned into ``lots`` folders, which can be delivered one at a time. Only one
        archive can be restored per root.
        """
        chunk_id = F.expr(f"greatest(line_no, 0) div {lines_per_piece:d} + 1")
        lines = lines.withColumn("piece", chunk_id)
        first_nonblank_line = F.min(F.min(F.when(~is_blank_line(), F.col("line_no"))))
        headers = lines.groupBy("file_path", "piece").agg(
            first_nonblank_line.over(Window.partitionBy("file_path")).alias("header_no")
        )
        dataset_pattern = f"^raw/({'|'.join(dataset.folder for dataset in DATASETS)})/"
        # Readers strip a byte-order mark at the start of a file, but not after a blank line.
        bom_padding = F.when(
            F.col("line_text").startswith(BYTE_ORDER_MARK), "\n"
        ).otherwise("")
        partition_columns = ["dataset", "lot", "name", "piece"]
        (
            lines.join(headers, ["file_path", "piece"])
            .repartition("file_path", "piece")
            .select(
                F.nullif(
                    F.regexp_extract("file_path", dataset_pattern, 1), F.lit("")
                ).alias("dataset"),
                F.pmod(F.hash("file_path"), F.lit(lots)).alias("lot"),
                F.regexp_replace("file_path", dataset_pattern, "").alias("name"),
                F.expr("if(line_no > header_no, piece, 0)").alias("piece"),
                "line_no",
                F.concat(bom_padding, "line_text").alias("value"),
            )
            .fillna("other", "dataset")
            .sortWithinPartitions(*partition_columns, "line_no")
            .drop("line_no")
            .write.partitionBy(*partition_columns)
            .text(f"{self.root}/raw/restored")
        )
        self.make_folders()

    def make_folders(self) -> None:
        """Create each dataset's landing and restore folders if they don't exist."""
        files = Files(self.spark)
        for dataset in DATASETS:
            files.make_folder(self.folder(dataset))
            files.make_folder(self.restored_folder(dataset))

    def _cells(
        self,
        dataset: Dataset,
        landing_reader: DataFrameReader | DataStreamReader,
        archive_reader: DataFrameReader | DataStreamReader,
    ) -> DataFrame:
        files = Files(self.spark)
        folder = self.folder(dataset)
        # Recursive lookup disables partition discovery on subfolders.
        text_df = landing_reader.text(
            folder, pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        if unreadable := files.modification_times(folder, UNREADABLE_FILES_GLOB):
            raise UnreadableFiles(f"rename {', '.join(sorted(unreadable))} in {folder}")
        lines = _extract_data_lines(text_df, dataset)
        archive_folder = self.restored_folder(dataset)
        if files.exists(archive_folder) and (
            lines.isStreaming or files.find(archive_folder, "lot=*")
        ):
            chunks = archive_reader.schema(RESTORED_LINES_SCHEMA).text(
                archive_folder, lineSep="\n"
            )
            chunks = chunks.filter(
                (F.col("piece") > 0) & F.col("name").rlike(r"\A[^/]*\.csv\z")
            )
            chunks = chunks.select("name", F.col("value").alias("line_text"))
            lines = lines.union(chunks.filter(~is_blank_line()))
        return _parse_csv_lines(lines, dataset)


def _extract_data_lines(text_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the file ``name`` and ``line_text`` of each non-blank line after the header.

    A task reads a file's lines in order, so headers are found at file boundaries. Detecting those
    requires state from the previous line, so a Python UDF gets one path hash per line, but no text.
    """

    @F.arrow_udf("boolean")
    def is_new_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            hashes = np.append(previous_hash, batch.drop_null())
            changed = np.zeros(len(batch), bool)
            previous_hash = hashes[-1]
            changed[np.asarray(batch.is_valid())] = hashes[1:] != hashes[:-1]
            yield pa.array(changed)

    path = F.col("_metadata.file_path")
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & (
        F.trim("value") != ""
    )
    lines = text_df.filter(path.rlike(rf"/raw/{dataset.folder}/[^/]+\z")).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "name"
        ),
        F.col("value").alias("line_text"),
        is_new_file.asNondeterministic()(
            F.when(is_header_candidate, F.xxhash64(path))
        ).alias("is_header"),
    )
    return lines.filter(~F.col("is_header") & ~is_blank_line()).drop("is_header")


def _parse_csv_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    line = F.col("line_text")
    fields = StructType.fromDDL(dataset.raw_schema).fields
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)
    )
    cells = F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, ",", len(fields) + 1)
    )

    def parse_field(position: int) -> Column:
        cell = F.get("cells", position)
        is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
        unquoted = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        value = (
            F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)
        )
        if fields[position].dataType == IntegerType():
            value = F.regexp_substr(value, F.lit(r"\A[+-]?[0-9]+\z")).try_cast("int")
        return value.alias(fields[position].name)

    # The explode stops Spark from inlining the split into downstream filters, so it runs once per line.
    path = F.concat(F.lit(f"raw/{dataset.folder}/"), "name").alias("file_path")
    split_df = lines.select("name", F.explode(F.array(cells)).alias("cells"))
    return split_df.select(path, *map(parse_field, range(len(fields))))
