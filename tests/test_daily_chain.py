"""End-to-end tests for the daily pipeline: incremental loads, failures, restarts and locking."""

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from riskloom import DataFolder, RiskRules
from riskloom.plans import build, staging
from riskloom.plans.daily import DailyPipeline
from riskloom.plans.run_log import (
    RunInProgress,
    RunLog,
    RunOptionsChanged,
    RunSuperseded,
    run_lock,
)
from riskloom.storage.warehouse import AUDIT, STAGING, Warehouse, generate_unique_prefix
from tests.deliveries import (
    INVALID_DELIVERY,
    MONDAY,
    MONDAY_SCORES,
    TUESDAY,
    TUESDAY_SCORES,
)
from tests.tables import (
    LOAD_TIME,
    OUTAGE_MESSAGE,
    failing_writes,
    collect_rows,
    write_files,
)


@pytest.fixture
def chain(spark, tmp_path) -> DailyPipeline:
    return DailyPipeline(spark, str(tmp_path), schema_prefix=generate_unique_prefix())


def read_scores(pipeline: DailyPipeline) -> list[tuple]:
    fact_df = pipeline.spark.table(f"{pipeline.schema_prefix}mart.risk_fact")
    return collect_rows(fact_df, "member_id", "risk_score")


def read_stage_statuses(
    pipeline: DailyPipeline, run_id: str, attempt: int
) -> list[str]:
    records = RunLog(pipeline.spark, pipeline.root, run_id).records()
    return [record.status for record in records if record.attempt == attempt]


def test_incremental_run_upserts_and_failed_build_publishes_nothing(chain, tmp_path):
    write_files(tmp_path, MONDAY)
    assert [record.row_count for record in chain.run("monday")] == [2, 1, 2, 5, 2]
    assert read_scores(chain) == MONDAY_SCORES

    write_files(tmp_path, TUESDAY)
    fact_table = build.RISK_FACT.table(chain.warehouse)
    with failing_writes(fact_table.path), pytest.raises(OSError, match=OUTAGE_MESSAGE):
        chain.run("tuesday")
    assert read_scores(chain) == MONDAY_SCORES
    assert build.DIM_MEMBERS.read(chain.warehouse).count() == 2

    chain.run("tuesday")
    assert read_scores(chain) == TUESDAY_SCORES
    txns_df = build.DIM_TRANSACTIONS.read(chain.warehouse)
    assert collect_rows(txns_df, "txn_id", "member_id", "month") == [
        (100, 3, 3),
        (101, 2, 3),
    ]
    read_table = chain.spark.newSession().table
    prefix = chain.schema_prefix
    assert collect_rows(
        read_table(f"{prefix}core.dim_transactions"), *txns_df.columns
    ) == collect_rows(txns_df)
    assert collect_rows(read_table(f"{prefix}stg.stg_members"), "member_id") == [
        (1,),
        (3,),
    ]

    replace(chain, full_refresh=True).rebuild()
    assert read_scores(chain) == [(1, 4), (3, 3)]


def test_restart_resumes_at_failed_stage_without_rewriting_output(chain, tmp_path):
    def list_cleaned_files() -> set[Path]:
        return set(tmp_path.glob("cleaned/**/*.parquet"))

    write_files(
        tmp_path, {path: text for path, text in MONDAY.items() if "Trans" not in path}
    )
    with pytest.raises(AnalysisException):
        chain.run("monday")
    assert read_stage_statuses(chain, "monday", 1) == [
        "done",
        "done",
        "failed",
        "not_run",
        "not_run",
    ]
    assert not (tmp_path / "cleaned/Transactions").exists()
    files_before_restart = list_cleaned_files()

    write_files(tmp_path, MONDAY)
    chain.run("monday")
    chain.run("monday")
    assert read_stage_statuses(chain, "monday", 2) == [
        "reused",
        "reused",
        "done",
        "done",
        "done",
    ]
    assert read_stage_statuses(chain, "monday", 3) == ["reused"] * 5
    assert files_before_restart < list_cleaned_files()
    assert read_scores(chain) == MONDAY_SCORES
    for option in ({"full_refresh": True}, {"rules": RiskRules(emergency_points=9)}):
        with pytest.raises(RunOptionsChanged):
            replace(chain, **option).run("monday")


def test_strict_run_leaves_models_unchanged_when_source_test_fails(chain, tmp_path):
    def list_model_files() -> set[Path]:
        return {
            *tmp_path.glob("warehouse/CORE/**/*"),
            *tmp_path.glob("warehouse/MART/**/*"),
        }

    write_files(tmp_path, MONDAY)
    chain.run("monday")
    monday_files = list_model_files()
    write_files(tmp_path, INVALID_DELIVERY)
    with pytest.raises(build.SourceTestsFailed, match="visits"):
        replace(chain, strict=True).run("tuesday")

    assert list_model_files() == monday_files
    assert read_scores(chain) == MONDAY_SCORES
    failed_df = (
        chain.warehouse.table(AUDIT, "source_tests").read().filter("status = 'fail'")
    )
    assert collect_rows(failed_df, "dataset", "column_name", "failures") == [
        ("visits", "visit_id", 1)
    ]

    chain.run("tuesday")
    assert read_scores(chain) == [(1, 9), (2, 3)]


def test_rebuild_creates_models_and_persistent_views_from_externally_loaded_tables(
    chain, awkward_tables
):
    spark = chain.spark
    rules = RiskRules(high_cost_bill=100, large_payment=2500)
    source_warehouse = Warehouse(
        spark, f"{chain.root}/elsewhere", generate_unique_prefix()
    )
    source_warehouse.create_schema(STAGING)
    sources = DataFolder(spark, awkward_tables).loads
    for dataset, df in sources.items():
        df.write.saveAsTable(source_warehouse.catalog_name(STAGING, dataset.name))

    assert replace(chain, rules=rules).rebuild(f"{source_warehouse.prefix}stg") == 49
    for name, expected_df in staging.staging_views(sources, rules).items():
        view_df = spark.newSession().table(f"{chain.schema_prefix}stg.{name}")
        assert (view_df.dtypes, collect_rows(view_df)) == (
            expected_df.dtypes,
            collect_rows(expected_df),
        )


def test_active_lock_is_renewed_and_abandoned_lock_expires(spark, tmp_path):
    root = write_files(tmp_path, {"locks/killed": ""})
    ttl = timedelta(seconds=4)
    with run_lock(spark, root, timedelta(0), renewal=ttl / 40):
        time.sleep(4.5)
        with pytest.raises(RunInProgress), run_lock(spark, root, ttl):
            pass
    with run_lock(spark, root, ttl):
        pass


def test_lock_rejects_concurrent_runs_unless_stale(spark, chain, tmp_path):
    with run_lock(spark, chain.root):
        with pytest.raises(RunInProgress):
            chain.run("monday")
        with run_lock(spark, chain.root, lifetime=timedelta(0)):
            pass
    assert list(tmp_path.glob("locks/*")) == []


def test_superseded_run_cannot_be_resumed(spark, tmp_path):
    monday_log, tuesday_log = (
        RunLog(spark, str(tmp_path), run_id) for run_id in ("monday", "tuesday")
    )
    assert monday_log.start(LOAD_TIME) < tuesday_log.start(LOAD_TIME)
    with pytest.raises(RunSuperseded):
        monday_log.attempt({"clean": lambda: 0})


def test_run_id_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        RunLog(spark, str(tmp_path), "../elsewhere")
