"""Tests for stored tables, folder overwrites, scratch storage and catalog registration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.storage.files import Files
from riskloom.storage.folders import (
    resolve_read_path,
    overwrite_folder,
    list_stale_paths,
)
from riskloom.storage.scratch import materialize, materialized, get_checkpoint_folder
from riskloom.storage.table import MAX_FOLDERS, StoredTable
from riskloom.storage.warehouse import CORE, Warehouse, generate_unique_prefix
from tests.tables import OUTAGE_MESSAGE, with_task_failure, create_df, collect_rows

SCHEMA = "id int, year int"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "a table"), ["year"])
    stored_table.replace(create_df(spark, SCHEMA, [(1, 2024), (2, 2025)]))
    return stored_table


def test_read_raises_for_missing_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "nothing"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_from_same_table_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") * 10))
    assert collect_rows(snapshot_df) == [(1, 2024), (2, 2025)]
    assert collect_rows(table.read()) == [(10, 2024), (20, 2025)]
    assert len(table.superseded_folders()) == 2


def test_failed_write_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match=OUTAGE_MESSAGE):
        table.replace(with_task_failure(table.read()))
    assert collect_rows(StoredTable(spark, table.path).read()) == [(1, 2024), (2, 2025)]


def test_replace_with_empty_df_preserves_schema(table):
    table.replace(table.read().limit(0))
    assert table.read().dtypes == [("id", "int"), ("year", "int")]
    assert collect_rows(table.read()) == []


def test_batch_replay_is_idempotent_after_compaction(spark, table):
    batch_df = create_df(spark, SCHEMA, [(3, 2025)])
    table.append(batch_df, batch_id=0)
    table.compact()
    table.append(batch_df, batch_id=0)
    assert collect_rows(table.read()) == [(1, 2024), (2, 2025), (3, 2025)]
    assert len(table.read().inputFiles()) == 2


def test_small_upserts_limit_folder_count_without_rewriting_base_folder(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(spark.range(50_000).withColumn("batch", F.lit(0)), ["id"], 0)
    (base_folder,) = table.version().folders
    for batch_id in range(1, 20):
        table.upsert(
            create_df(spark, "id bigint, batch int", [(batch_id % 4, batch_id)]),
            ["id"],
            batch_id,
        )
        oldest_folder, *newer_folders = table.version().folders
        assert oldest_folder == base_folder and len(newer_folders) <= MAX_FOLDERS
    assert collect_rows(table.read().filter("id < 5")) == [
        (0, 16),
        (1, 17),
        (2, 18),
        (3, 19),
        (4, 0),
    ]
    assert table.count() == 50_000


def test_repeated_appends_limit_folder_count_per_partition(spark, table):
    for batch_id in range(3, 14):
        table.append(create_df(spark, SCHEMA, [(batch_id, 2025)]), batch_id)
    assert len(table.version().folders) <= MAX_FOLDERS
    assert collect_rows(table.read()) == [
        (1, 2024),
        *[(row_id, 2025) for row_id in range(2, 14)],
    ]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="layout"):
        table.append(create_df(spark, "id string, year int", [("3", 2025)]))


def test_deferred_writes_commit_only_on_success(spark, table):
    other_reader = StoredTable(spark, table.path)
    df = create_df(spark, SCHEMA, [(9, 2030)])
    with pytest.raises(ZeroDivisionError), table.held_back():
        table.replace(df)
        raise ZeroDivisionError
    with table.held_back():
        table.append(df)
        assert (table.read().count(), other_reader.read().count()) == (3, 2)
    assert other_reader.read().count() == 3


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    folder = str(tmp_path / "folder")
    assert (
        overwrite_folder(
            create_df(spark, SCHEMA, [(1, 2024), (2, 2025)]), folder, ["year"]
        )
        == 2
    )
    assert (
        overwrite_folder(create_df(spark, SCHEMA, [(3, 2025)]), folder, ["year"]) == 1
    )
    assert collect_rows(spark.read.parquet(folder)) == [(3, 2025)]
    assert overwrite_folder(create_df(spark, SCHEMA, []), folder, ["year"]) == 0
    assert spark.read.parquet(folder).columns == ["id", "year"]


def test_overwrite_backs_up_folder_on_success_and_preserves_it_on_failure(
    spark, tmp_path
):
    folder = str(tmp_path / "folder")
    overwrite_folder(spark.range(1), folder)
    overwrite_folder(spark.range(2), folder)
    (backup_path,) = list_stale_paths(spark, str(tmp_path))
    with pytest.raises(Exception, match=OUTAGE_MESSAGE):
        overwrite_folder(with_task_failure(spark.range(3)), folder)
    assert [spark.read.parquet(path).count() for path in (backup_path, folder)] == [
        1,
        2,
    ]


def test_overwrite_rolls_back_when_staging_move_fails(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "folder")
    original_move = Files.move

    def fail_staging_move(files: Files, source: str, target: str) -> None:
        if source.endswith("-draft") and target == folder:
            raise OSError(OUTAGE_MESSAGE)
        original_move(files, source, target)

    overwrite_folder(spark.range(1), folder)
    monkeypatch.setattr(Files, "move", fail_staging_move)
    with pytest.raises(OSError, match=OUTAGE_MESSAGE):
        overwrite_folder(spark.range(2), folder)
    assert spark.read.parquet(folder).count() == 1


def test_read_path_resolves_to_backup_after_crash_between_moves(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path / "a-folder")
    original_move = Files.move

    def fail_move_to_folder(files: Files, source: str, target: str) -> None:
        if target == folder:
            raise OSError(OUTAGE_MESSAGE)
        original_move(files, source, target)

    assert resolve_read_path(spark, folder) == folder
    for row_id in (1, 2):
        overwrite_folder(create_df(spark, SCHEMA, [(row_id, 2024)]), folder, ["year"])
        assert resolve_read_path(spark, folder) == folder
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match=OUTAGE_MESSAGE
        ):
            patch.setattr(Files, "move", fail_move_to_folder)
            overwrite_folder(spark.range(9), folder)
        backup_path = resolve_read_path(spark, folder)
        assert collect_rows(spark.read.parquet(backup_path)) == [(row_id, 2024)]
        expected_stale_paths = set(map(str, Path(backup_path).parent.iterdir())) - {
            backup_path
        }
        assert set(list_stale_paths(spark, str(tmp_path))) == expected_stale_paths


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    files = Files(spark)
    path = str(tmp_path / "note.json")
    files.write_json(path, {"kept": True})
    with pytest.raises(FileExistsError):
        files.write_json(path, {"kept": False})
    assert files.read_json(path) == {"kept": True}


def test_scratch_tables_use_checkpoint_dir_and_only_scoped_table_is_deleted(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(3)) as scoped_df:
        paths = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (retained_df, scoped_df)
        ]
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )
    assert [path.exists() for path in paths] == [True, False]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_registered_table_reflects_data_and_schema_changes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), generate_unique_prefix())
    for df in (spark.range(1), spark.range(2), create_df(spark, SCHEMA, [(1, 2024)])):
        warehouse.table(CORE, "flat").replace(df)
        warehouse.register(CORE, "flat")
        assert collect_rows(
            spark.table(f"{warehouse.prefix}core.flat")
        ) == collect_rows(df)


def test_registered_table_reflects_overwritten_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), generate_unique_prefix())
    table = warehouse.table(CORE, "years", ("year",))
    table.replace(create_df(spark, SCHEMA, [(1, 2024), (2, 2025)]))
    warehouse.register(CORE, "years")
    table.replace_partitions(create_df(spark, SCHEMA, [(3, 2025)]), {(2025,)})
    warehouse.register(CORE, "years")
    assert collect_rows(spark.table(f"{warehouse.prefix}core.years")) == [
        (1, 2024),
        (3, 2025),
    ]

    for write in (table.replace, table.append, table.append, table.replace):
        write(create_df(spark, SCHEMA, [(4, 2026)]))
        warehouse.register(CORE, "years")
        assert collect_rows(
            spark.table(f"{warehouse.prefix}core.years")
        ) == collect_rows(table.read())


def test_registered_table_returns_latest_row_per_key_after_upserts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), generate_unique_prefix())
    batches = (
        [(1, 2020), (2, 2020), (3, 2020)],
        [(2, 2021), (3, 2021)],
        [(3, None), (4, 2022)],
    )
    for rows in batches:
        warehouse.table(CORE, "keyed").upsert(create_df(spark, SCHEMA, rows), ["id"])
        warehouse.register(CORE, "keyed")
    catalog_df = spark.newSession().table(f"{warehouse.prefix}core.keyed")
    assert collect_rows(catalog_df) == [(1, 2020), (2, 2021), (3, None), (4, 2022)]
