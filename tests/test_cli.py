"""Tests for the console output, written data and exit code of each CLI subcommand."""

import json
import os

import pyarrow.parquet as pq
import pytest

from riskloom import DataFolder
from riskloom.cli import main
from riskloom.jobs import discover_queries
from riskloom.learning.activity import ACTIVITY_FEATURES
from riskloom.learning.segments import Segmentation
from riskloom.plans.run_log import run_lock
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.storage.warehouse import CORE, Warehouse, generate_unique_prefix
from riskloom.streaming.live import LIVE_TABLES, LiveTables
from tests.deliveries import MONDAY, TUESDAY
from tests.tables import (
    LOAD_TIME,
    arrow_table,
    member,
    payment,
    collect_rows,
    visit,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_daily_scores_delivery_with_custom_rules(spark, tmp_path, capsys):
    root = write_files(tmp_path, MONDAY)
    prefix = generate_unique_prefix()
    (tmp_path / "rules.json").write_text(json.dumps({"suspicious_merchant_points": 30}))
    assert (
        main(
            ["daily", root, "--rules", f"{root}/rules.json", "--schema-prefix", prefix]
        )
        == 0
    )
    assert "build: done, 2 rows" in capsys.readouterr().out
    fact_df = spark.table(f"{prefix}mart.risk_fact")
    assert collect_rows(fact_df, "name", "risk_score") == [
        ("Ann Lee", 14),
        ("Bo Ray", 30),
    ]


@pytest.mark.parametrize("command", ["daily", "clean", "build"])
def test_command_reports_error_when_root_is_locked(spark, tmp_path, capsys, command):
    with run_lock(spark, str(tmp_path)):
        assert main([command, str(tmp_path)]) == 1
    assert f"{command} failed: another run holds" in capsys.readouterr().err


def test_clean_and_load_report_each_dataset(tmp_path, capsys):
    root = write_files(
        tmp_path, {**MONDAY, "target.json": json.dumps({"path": f"{tmp_path}/out"})}
    )
    assert main(["clean", root]) == 0
    datasets = [f"GONE={root}/gone", f"VISITS={root}/cleaned/Visits"]
    assert main(["load", *datasets, "--options", f"{root}/target.json"]) == 1
    assert capsys.readouterr().out.splitlines() == [
        "members: 2 rows",
        "visits: 1 rows",
        "transactions: 2 rows",
        "GONE: FAILED",
        "VISITS: SUCCESS",
    ]


def test_ingest_processes_each_file_once_regardless_of_age(spark, tmp_path):
    command = ["ingest", write_files(tmp_path, MONDAY), "--to", f"{tmp_path}/live"]
    assert main(command) == 0
    write_files(
        tmp_path, {"raw/Transactions/next.csv": TUESDAY["raw/Transactions/daily.csv"]}
    )
    os.utime(tmp_path / "raw/Transactions/next.csv", (86400, 86400))
    assert main(command) == main(command) == 0
    cleaned_df = spark.read.parquet(f"{tmp_path}/live/cleaned/Transactions")
    assert collect_rows(cleaned_df, "txn_id", "month") == [(100, 2), (100, 3), (101, 3)]


def test_stream_populates_all_live_tables_idempotently(spark, tmp_path):
    input_rows = {
        "member_loads": member(7),
        "visit_loads": visit(1, 7),
        "txn_loads": payment(1, 7, amount=90000.0),
        "fraud_reviews": (1, LOAD_TIME, 1),
    }
    for name, row in input_rows.items():
        pq.write_to_dataset(
            arrow_table(TABLE_SCHEMAS[name], [row]), tmp_path / f"{name}.parquet"
        )
    command = ["stream", f"{tmp_path}/root", str(tmp_path)]
    assert main(command) == main(command) == 0

    live = LiveTables(
        DataFolder(spark, str(tmp_path)), Warehouse.under(spark, f"{tmp_path}/root")
    )
    assert {live.table(name).read().count() for name in LIVE_TABLES} == {1}
    assert collect_rows(live.table("risk_scores").read()) == [(7, 1, 1, 3, LOAD_TIME)]


@pytest.mark.parametrize(
    ("model", "column", "value"),
    [
        ("behavior_segments", "segment", 0),
        ("claim_denial_model", "denial_probability", 0.5),
    ],
)
def test_score_applies_saved_model(
    spark, awkward_tables, tmp_path, model, column, value
):
    zero_weight_model = {"intercept": 0.0, "weights": {"size": 0.0}, "effects": []}
    folder = write_files(tmp_path, {"model.json": json.dumps(zero_weight_model)})
    Segmentation([*ACTIVITY_FEATURES], [0.0] * 6, [1.0] * 6, [[0.0] * 6]).save(
        spark, folder
    )
    assert (
        main(
            [
                "score",
                model,
                awkward_tables,
                "--model",
                folder,
                "--output",
                f"{folder}/o",
            ]
        )
        == 0
    )
    assert set(collect_rows(spark.read.parquet(f"{folder}/o"), column)) == {(value,)}


def test_superseded_lists_only_unreferenced_data_folders(spark, tmp_path, capsys):
    table = Warehouse(spark, f"{tmp_path}/warehouse").table(CORE, "numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(5))
    assert main(["superseded", str(tmp_path)]) == 0
    (folder,) = capsys.readouterr().out.splitlines()
    assert spark.read.parquet(folder).count() == 1


def test_query_writes_result_to_output_path(spark, awkward_tables, tmp_path):
    assert (
        main(["query", "flag_precision", awkward_tables, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *discover_queries()
    ]
