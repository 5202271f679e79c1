"""Tests for the load job, including the state of each target table after a partial failure."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from riskloom.plans.loading import (
    CATALOG_FORMAT,
    WAREHOUSE_FORMAT,
    LoadFailed,
    load_datasets,
)
from riskloom.storage.table import StoredTable
from riskloom.storage.warehouse import generate_unique_prefix
from tests.tables import OUTAGE_MESSAGE, create_df, collect_rows

OLD, NEW = [(0,)], [(1, 2025)]


@pytest.fixture
def datasets(spark, tmp_path) -> list[tuple[str, str]]:
    """Return a missing dataset followed by a partitioned dataset with a dotted column name."""
    df = create_df(spark, "id int, year int", NEW).withColumnRenamed("id", "visit.id")
    df.write.partitionBy("year").parquet(str(tmp_path / "present"))
    return [
        (str(tmp_path / "absent"), "ABSENT"),
        (str(tmp_path / "present"), "PRESENT"),
    ]


@pytest.fixture
def tables(spark, tmp_path, datasets) -> list[StoredTable]:
    """Create the target tables, seeded with data to simulate a previous load."""
    target_tables = [
        StoredTable(spark, f"{tmp_path}/tables/{name}") for _, name in datasets
    ]
    for table in target_tables:
        table.replace(spark.range(1))
    return target_tables


def test_failed_dataset_is_logged_and_leaves_its_table_unchanged(
    spark, tmp_path, datasets, tables, caplog
):
    results = load_datasets(
        spark, datasets, WAREHOUSE_FORMAT, {"path": f"{tmp_path}/tables"}
    )
    assert [result.status for result in results] == ["FAILED", "SUCCESS"]
    assert "into ABSENT" in caplog.text
    assert [collect_rows(table.read()) for table in tables] == [OLD, NEW]
    assert tables[1].read().columns == ["VISIT_ID", "YEAR"]


def test_strict_load_leaves_all_tables_unchanged_on_failure(
    spark, tmp_path, datasets, tables
):
    options = {"path": f"{tmp_path}/tables"}
    with pytest.raises(LoadFailed, match="ABSENT"):
        load_datasets(spark, datasets, WAREHOUSE_FORMAT, options, strict=True)
    assert [collect_rows(table.read()) for table in tables] == [OLD, OLD]


def test_table_name_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="table name"):
        load_datasets(
            spark, [(str(tmp_path), "..")], "parquet", {"path": f"{tmp_path}/export"}
        )


def test_load_supports_spark_formats_and_overwrites_target(spark, tmp_path, datasets):
    for _ in range(2):
        load_datasets(
            spark, datasets, "csv", {"path": f"{tmp_path}/export", "header": "true"}
        )
    (csv_file,) = tmp_path.glob("export/PRESENT/*.csv")
    assert csv_file.read_text() == "VISIT_ID,YEAR\n1,2025\n"


def test_catalog_table_is_replaced_by_name_unless_write_fails(spark, datasets):
    (_, (folder, _)), table = datasets, f"default.{generate_unique_prefix()}visits"
    spark.range(1).write.saveAsTable(table)
    task_failure_options = {"parquet.block.size": "not a number"}
    with pytest.raises(LoadFailed):
        load_datasets(
            spark, [(folder, table)], CATALOG_FORMAT, task_failure_options, strict=True
        )
    assert collect_rows(spark.newSession().table(table)) == OLD

    load_datasets(spark, [(folder, table)], CATALOG_FORMAT, {}, strict=True)
    assert collect_rows(spark.newSession().table(table), "VISIT_ID", "YEAR") == NEW


def test_connector_load_targets_table_name_or_path_and_isolates_failures(
    spark, tmp_path, datasets
):
    class Writer(DataSourceWriter):
        def __init__(self, target: Path, overwrite: bool) -> None:
            self.target, self.overwrite = target, overwrite

        def write(self, rows) -> WriterCommitMessage:
            if self.target.name == "LOCKED":
                raise OSError(OUTAGE_MESSAGE)
            message = WriterCommitMessage()
            message.rows = list(map(tuple, rows))
            return message

        def commit(self, messages) -> None:
            rows = [row for message in messages for row in message.rows]
            self.target.write_text(json.dumps([self.overwrite, rows]))

    class Connector(DataSource):
        def writer(self, schema, overwrite: bool) -> Writer:
            target = (
                self.options.get("path")
                or f"{self.options['home']}/{self.options['dbtable']}"
            )
            return Writer(Path(target), overwrite)

    spark.dataSource.register(Connector)
    _, (folder, _) = datasets
    for option, table_names in (("home", ["LOCKED", "BY_NAME"]), ("path", ["BY_PATH"])):
        targets = [(folder, table) for table in table_names]
        *failed, loaded = load_datasets(
            spark, targets, "Connector", {option: str(tmp_path)}
        )
        assert all(OUTAGE_MESSAGE in str(result.error) for result in failed)
        assert json.loads((tmp_path / loaded.table).read_text()) == [True, [[1, 2025]]]
    assert not (tmp_path / "LOCKED").exists()
