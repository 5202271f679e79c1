"""Versioned Parquet tables that stay readable while they are rewritten.

Spark can't overwrite a folder that it is reading, and an interrupted overwrite loses the table.
Each write therefore goes to a new subfolder and is committed by a JSON manifest that lists the
table's subfolders. Nothing is deleted; ``superseded_folders`` lists what can be expired.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.storage.files import Files
from riskloom.storage.folders import rebalance_for_write

Partition = tuple[int, ...]

# A partition with more folders than this has its newest ones compacted before another is added.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table snapshot. ``batch_id`` is the last micro-batch that it contains.

    If ``keys`` is set, a row supersedes rows with the same key in earlier folders. ``marks`` holds
    each timestamp column's high-water mark; like ``row_count``, it is None if it requires a scan.
    """

    schema: dict
    partition_by: list[str]
    folders: list[str]
    batch_id: int | None
    keys: Sequence[str] = ()
    marks: dict[str, str] | None = None
    row_count: int | None = None


def parse_partition_path(folder: str) -> Partition:
    """Parse the partition values from a path such as ``write=ab12/year=2025/month=3``."""
    return tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[1:])


class StoredTable:
    """A single-writer table, optionally partitioned by non-null integer columns.

    Writes with a streaming ``batch_id`` are idempotent: a batch that the table already contains is
    skipped, so a replay after a failure creates no duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._files = Files(spark)
        self._last_seen = 0
        self._holding = False
        self._held: TableVersion | None = None

    def version(self) -> TableVersion | None:
        """Return the current version, or None before the first write."""
        if self._held:
            return self._held
        number = self._current_number()
        return (
            TableVersion(**self._files.read_json(self._version_path(number)))
            if number
            else None
        )

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._held is not None or self._current_number() > 0

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch, or a later one, has been written."""
        if batch_id is None:
            return False
        last_batch_id = self._last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = [
            f
            for f in version.folders
            if partitions is None or parse_partition_path(f) in partitions
        ]
        return self._read(version, folders)

    def count(self) -> int:
        """Return the row count. After ``replace`` it comes from the manifest, without a Spark job."""
        row_count = self.version().row_count
        return self.read().count() if row_count is None else row_count

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rebalance_for_write(rows, self.partition_by), [], batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, creating the table if it doesn't exist."""
        self.replace_partitions(
            rebalance_for_write(rows, self.partition_by), (), batch_id
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert rows by key. Their keys must be unique and non-null.

        Only the incoming rows are written (merge-on-read). The table must be unpartitioned.
        """
        self.compact(MAX_FOLDERS)
        self._write(rows, self._folders_matching(rows), batch_id, keys)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        batch_id: int | None = None,
    ) -> None:
        """Drop the given partitions and append ``rows``, which may belong to any partition.

        The rows aren't shuffled, since those read from this table are already grouped by partition.
        """
        self.compact(MAX_FOLDERS)
        folders = self._folders_matching(rows)
        retained_folders = [
            folder
            for folder in folders
            if parse_partition_path(folder) not in partitions
        ]
        self._write(rows, retained_folders, batch_id)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition's newest folders so that at most ``max_folders`` remain.

        Compaction is size-tiered: an older folder is rewritten only once the newer ones together
        reach its size, which keeps write amplification low over many appends.
        """
        version, folders_by_partition, to_compact = (
            self.version(),
            defaultdict(list),
            [],
        )
        for folder in version.folders if version else ():
            folders_by_partition[parse_partition_path(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > max_folders:
                sizes = [
                    self._files.size(f"{self.path}/{folder}") for folder in folders
                ]
                start_candidates = (
                    i for i in range(max_folders) if sizes[i] <= sum(sizes[i + 1 :])
                )
                to_compact += folders[next(start_candidates, max_folders - 1) :]
        if to_compact:
            rows = self._read(version, to_compact).hint("rebalance", *self.partition_by)
            self._write(rows, [f for f in version.folders if f not in to_compact], None)

    def superseded_folders(self) -> list[str]:
        """List the unreferenced data folders left by earlier versions and interrupted writes."""
        version = self.version()
        active_folders = set(version.folders if version else [])
        return [
            f"{self.path}/{path}"
            for path in self._written("write=*")
            if path not in active_folders
        ]

    @contextmanager
    def held_back(self) -> Iterator[None]:
        """Stage writes, visible only to this instance, and commit them on successful context exit."""
        self._holding = True
        try:
            yield
            if self._held:
                self._publish(self._held)
        finally:
            self._holding, self._held = False, None

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    def _current_number(self) -> int:
        """Return the latest version number, or 0. Manifests are listed only if no number is cached."""
        number = self._last_seen
        if not number:
            manifests = self._files.find(f"{self.path}/_versions", "[0-9]*.json")
            number = int(manifests[-1].removesuffix(".json")) if manifests else 0
        while self._files.exists(self._version_path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _last_batch(self) -> int | None:
        version = self.version()
        return version.batch_id if version else None

    def _folders_matching(self, rows: DataFrame) -> list[str]:
        version = self.version()
        if version is None:
            return []
        stored_layout = (
            StructType.fromJson(version.schema).simpleString(),
            version.partition_by,
        )
        incoming_layout = (rows.schema.simpleString(), self.partition_by)
        if incoming_layout != stored_layout:
            raise ValueError(
                f"{self.path} has the layout {stored_layout}, not {incoming_layout}"
            )
        return version.folders

    def _written(self, folder: str) -> list[str]:
        partition_globs = [f"{column}=*" for column in self.partition_by]
        return self._files.find(self.path, "/".join([folder, *partition_globs]))

    def _read(self, version: TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in folders]
        rows = reader.parquet(*paths)
        if version.keys and len(folders) > 1:
            write_order = F.array_position(
                F.lit(folders), F.concat(F.lit("write="), "write")
            )
            rows = rows.withColumn("_place", write_order)
            updates = reader.parquet(*paths[1:]).withColumn("_place", write_order)
            key_conditions = [rows[key] == updates[key] for key in version.keys]
            rows = rows.join(
                updates,
                [*key_conditions, rows["_place"] < updates["_place"]],
                "left_anti",
            )
        return rows.select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        retained_folders: list[str],
        batch_id: int | None,
        keys: Sequence[str] = (),
    ) -> None:
        if self.holds_batch(batch_id):
            return
        folder = f"write=w{uuid4().hex}"
        observation = Observation()
        timestamp_columns = [
            name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
        ]
        max_timestamps = [
            F.max(f"`{name}`").cast("string").alias(name) for name in timestamp_columns
        ]
        observed_df = rows.observe(
            observation, F.count("*").alias("_rows"), *max_timestamps
        )
        observed_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{folder}"
        )
        metrics = observation.get

        watermarks = self.version().marks if retained_folders else {}
        if watermarks is not None:
            watermarks = {
                name: max(watermarks.get(name, ""), metrics[name] or "")
                for name in timestamp_columns
            }
        version = TableVersion(
            schema=rows.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=(
                retained_folders
                if retained_folders and not metrics["_rows"]
                else retained_folders + self._written(folder)
            ),
            batch_id=self._last_batch() if batch_id is None else batch_id,
            keys=keys or (self.version().keys if retained_folders else ()),
            marks=watermarks,
            row_count=None if retained_folders else metrics["_rows"],
        )
        if self._holding:
            self._held = version
        else:
            self._publish(version)

    def _publish(self, version: TableVersion) -> None:
        self._files.write_json(
            self._version_path(self._current_number() + 1), asdict(version)
        )
