"""A layered warehouse of stored tables, with one catalog schema per layer."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from riskloom.storage.files import Files
from riskloom.storage.table import StoredTable, TableVersion

# Warehouse layers: staged sources and their views, conformed tables, marts, and data quality results.
STAGING = "STG"
CORE = "CORE"
MART = "MART"
AUDIT = "AUDIT"
# The layer for tables maintained by streaming jobs.
LIVE = "LIVE"


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables under ``<root>/<layer>/<name>``.

    ``prefix`` is prepended to all schema and view names, so that warehouses can share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def under(
        cls, spark: SparkSession, storage_root: str, prefix: str = ""
    ) -> "Warehouse":
        """Return the warehouse under a storage root, alongside its raw and cleaned zones."""
        return cls(spark, f"{storage_root}/warehouse", prefix)

    def folder(self, layer: str) -> str:
        """Return the folder that contains a layer's tables."""
        return f"{self.root}/{layer}"

    def table(
        self, layer: str, name: str, partition_by: tuple[str, ...] = ()
    ) -> StoredTable:
        """Return a handle to a warehouse table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder(layer)}/{name}", partition_by)

    def superseded_folders(self) -> list[str]:
        """List the data folders that are not referenced by any table's current version."""
        folders = []
        for path in Files(self.spark).find(self.root, "*/*"):
            layer, name = path.split("/")
            if version := self.table(layer, name).version():
                folders += self.table(
                    layer, name, tuple(version.partition_by)
                ).superseded_folders()
        return folders

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the schema-qualified name of a table or view, quoted for use in SQL."""
        return f"{self._schema_name(layer)}.{_quote_identifier(name.lower())}"

    def create_schema(self, layer: str) -> None:
        """Create a layer's schema in the catalog if it doesn't exist."""
        name = self._schema_name(layer)
        location = _quote_literal(self.folder(layer))
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")

    def create_view(self, layer: str, name: str, query: str) -> None:
        """Create a persistent view in the catalog, or atomically redefine an existing one."""
        self.create_schema(layer)
        full_name = self.catalog_name(layer, name)
        command = "ALTER" if self._kind(full_name) else "CREATE"
        self.spark.sql(f"{command} VIEW {full_name} AS {query}")

    def register(self, layer: str, name: str) -> None:
        """Register the table's current files as ``<layer>.<name>``, updating the catalog in place.

        The entry is an external table. The catalog allows only one location per partition, so a
        table that has been appended to permanently becomes a view over the table ``<name>_folders``.
        """
        table = self.table(layer, name)
        full_name = self.catalog_name(layer, name)
        version = table.version()
        schema = StructType.fromJson(version.schema).toNullable()
        self.create_schema(layer)
        partition_folders = {
            folder.partition("/")[2]: folder for folder in version.folders
        }
        if (
            len(partition_folders) == len(version.folders)
            and self._kind(full_name) != "VIEW"
        ):
            stale_partitions = self._point(
                full_name, schema, version.partition_by, table.path, partition_folders
            )
        else:
            view_name = full_name
            full_name = self.catalog_name(layer, f"{name}_folders")
            partition_by = ["write", *version.partition_by]
            partition_folders = {f: f for f in version.folders}
            schema = schema.add("write", "string")
            stale_partitions = self._point(
                full_name, schema, partition_by, table.path, partition_folders
            )
            if self._kind(view_name) != "VIEW":
                self._drop(view_name)
            self.create_view(layer, name, _build_snapshot_sql(full_name, version))
        if stale_partitions:
            self.spark.sql(
                f"ALTER TABLE {full_name} DROP {', '.join(map(_partition_clause, stale_partitions))}"
            )

    def _schema_name(self, layer: str) -> str:
        return _quote_identifier(f"{self.prefix}{layer}".lower())

    def _kind(self, full_name: str) -> str | None:
        """Return EXTERNAL, VIEW or None if missing. Reject managed tables, which own their files."""
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(full_name).tableType
            if catalog.tableExists(full_name)
            else None
        )
        if table_type == "MANAGED":
            raise ValueError(f"{full_name} exists and is not an external table")
        return table_type

    def _drop(self, full_name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {full_name}")

    def _point(
        self,
        name: str,
        schema: StructType,
        partition_by: list[str],
        root: str,
        partition_folders: dict[str, str],
    ) -> set[str]:
        """Set the partition locations of an external table and return its stale partitions."""
        sql = self.spark.sql
        locations = {
            p: _quote_literal(f"{root}/{f}") for p, f in partition_folders.items()
        }
        registered = set()
        if self._kind(name) and set(self.spark.table(name).schema) == set(schema):
            registered = (
                {row[0] for row in sql(f"SHOW PARTITIONS {name}").collect()}
                if partition_by
                else {""}
            )
        else:
            self._drop(name)
            partition_ddl = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            location = _quote_literal(root) if partition_by else locations.pop("")
            create_ddl = f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
            sql(f"{create_ddl} {partition_ddl} LOCATION {location}")
        for partition in registered & locations.keys():
            sql(
                f"ALTER TABLE {name} {_partition_clause(partition)} SET LOCATION {locations[partition]}"
            )
        if add_clauses := [
            f"{_partition_clause(p)} LOCATION {locations[p]}"
            for p in locations.keys() - registered
        ]:
            sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
        return registered - locations.keys()


def generate_unique_prefix() -> str:
    """Generate a unique warehouse prefix that isolates a trial run from the shared schemas."""
    return f"trial_{uuid4().hex[:12]}_"


def _build_snapshot_sql(folders_table: str, version: TableVersion) -> str:
    """Build the query for a version's rows, over a table with one partition per data folder."""
    partition_by = ["write", *version.partition_by]
    path_expr = " || '/' || ".join(
        f"'{column}=' || {column}" for column in partition_by
    )
    write_order = f"array_position(array({', '.join(map(_quote_literal, version.folders or ['']))}), {path_expr})"
    subquery = f"(SELECT *, {write_order} AS _place FROM {folders_table})"
    anti_join = ""
    if version.keys:
        key_condition = " AND ".join(f"own.{key} = later.{key}" for key in version.keys)
        is_newer = "later._place > 1 AND later._place > own._place"
        anti_join = f"ANTI JOIN {subquery} AS later ON {key_condition} AND {is_newer}"
    return f"SELECT * EXCEPT (write, _place) FROM {subquery} AS own {anti_join} WHERE _place > 0"


def _partition_clause(place: str) -> str:
    """Build the PARTITION clause for a path such as ``year=2025/month=3``; empty if unpartitioned."""
    segments = (segment.partition("=") for segment in place.split("/"))
    return (
        place
        and f"PARTITION ({', '.join(f'{key}={_quote_literal(value)}' for key, _, value in segments)})"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
