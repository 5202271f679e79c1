"""Tests for reading raw zone CSV files. All names and malformed lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from riskloom.quality.delivery import check_file_layouts
from riskloom.session import session_settings
from riskloom.sources.raw_zone import BYTE_ORDER_MARK, RawZone, UnreadableFiles
from riskloom.sources.schemas import MEMBERS, VISITS
from riskloom.streaming.replay import run_available_now
from tests.tables import create_df, sort_rows, collect_rows, write_files

# Maps each line of a file to its first two parsed fields, or None if the line is skipped.
EDGE_CASE_LINES = {
    " ": None,
    "header": None,
    f"{BYTE_ORDER_MARK}header": (f"{BYTE_ORDER_MARK}header", None),
    "\t": ("\t", None),
    "wide" + ",x" * 260_000: ("wide", "x"),
    '"wide ""and"", quoted"' + ',""' * 260_000: ('wide "and", quoted', None),
    '"comma last,"': ("comma last,", None),
    '",open': ('"', "open"),
}
EDGE_CASE_ROWS = [fields for fields in EDGE_CASE_LINES.values() if fields]


def collect_stream_batches(zone: RawZone) -> list[list[tuple]]:
    batches = []
    stream_df = zone.stream(MEMBERS, files_per_batch=1).select("member_id", "name")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_rows(batch_df))
    )
    run_available_now(zone.spark, writer)
    return batches


def test_read_parses_fields_by_position_and_tolerates_malformed_lines(spark, tmp_path):
    lines = [
        "",
        "whatever,the,header,says",
        '1,"Lee, Ann",40',
        "   ",
        '2,"",forty',
        "3",
        "4, Bo ,+7,F,Alden,2020-01-01,Active,Low,surplus,cells",
        "member_id,name,age",
    ]
    zone = RawZone(
        spark, write_files(tmp_path, {"raw/Members/a.csv": "\n".join(lines)})
    )
    assert collect_rows(zone.read(MEMBERS), "member_id", "name", "age") == [
        ("1", "Lee, Ann", 40),
        ("2", None, None),
        ("3", None, None),
        ("4", " Bo ", 7),
        ("member_id", "name", None),
    ]


def test_reads_only_top_level_csv_files(spark, tmp_path):
    names = ["a+b 1%.csv", "b.csv.tmp", "c.CSV", "archive/d.csv", "day=1/e.csv"]
    root = write_files(tmp_path, {f"raw/Members/{name}": "header\n1" for name in names})
    assert collect_rows(RawZone(spark, root).read(MEMBERS), "file_path") == [
        ("raw/Members/a+b 1%.csv",)
    ]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    zone = RawZone(spark, write_files(tmp_path, {"raw/Members/readme.txt": ""}))
    assert zone.read(MEMBERS).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        zone.read(VISITS)


def test_large_file_is_restored_in_chunks_and_read_as_one_file(spark, tmp_path):
    texts = ["", " ", "", "", "header", *map(str, range(10)), "", "", "", "10"]
    lines = [
        ("raw/Members/long.csv", line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    zone = RawZone(spark, str(tmp_path))
    zone.restore(create_df(spark, "raw_lines", lines[::-1]), lines_per_piece=3)

    assert len(list(tmp_path.rglob("part-*"))) > 3
    expected = sorted(
        ("raw/Members/long.csv", str(member_id)) for member_id in range(11)
    )
    assert collect_rows(zone.read(MEMBERS), "file_path", "member_id") == expected
    assert [len(batch) for batch in collect_stream_batches(zone)] == [11]
    assert zone.read(VISITS).count() == 0


def test_restore_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../out.csv",
        f"{tmp_path}/out.csv",
        "raw/../../out.csv",
        "raw/Members/in.csv",
    ]
    lines_df = create_df(spark, "raw_lines", [(path, 1, "x") for path in paths])
    RawZone(spark, f"{tmp_path}/root").restore(lines_df)
    part_files = list(tmp_path.rglob("part-*"))
    assert [path.read_text() for path in part_files] == ["x\n"] * 4
    assert all(
        path.is_relative_to(tmp_path / "root/raw/restored") for path in part_files
    )


def test_edge_case_lines_parse_consistently_across_input_splits_and_streaming(
    spark, tmp_path
):
    files = {
        f"raw/Members/{name}": "\r\n".join(EDGE_CASE_LINES)
        for name in ("a.csv", "piece-2~a.csv")
    }
    zone = RawZone(spark, write_files(tmp_path, files))
    expected = sort_rows((path, *fields) for path in files for fields in EDGE_CASE_ROWS)
    single_partition_settings = {"spark.sql.files.minPartitionNum": "1"}
    for settings in (
        single_partition_settings,
        {"spark.sql.files.maxPartitionBytes": "400k"},
    ):
        with session_settings(spark, settings):
            assert (
                collect_rows(zone.read(MEMBERS), "file_path", "member_id", "name")
                == expected
            )
    assert collect_stream_batches(zone) == [sort_rows(EDGE_CASE_ROWS)] * 2


@pytest.mark.parametrize("file", ["_late.csv", ".x.csv", ".csv", "m_06:00.csv"])
def test_unreadable_file_raises_error_with_file_name(spark, tmp_path, file):
    zone = RawZone(spark, write_files(tmp_path, {f"raw/Members/{file}": "header\n1"}))
    for read in (zone.read, zone.stream):
        with pytest.raises(UnreadableFiles, match=file):
            read(MEMBERS)


def test_distributed_restore_preserves_all_lines_for_any_file_name(
    spark, tmp_path, event_log
):
    names = [
        "_late.csv",
        ".x.csv",
        "m_06:00.csv",
        "piece-2~a.csv",
        "a.csv",
        "a=%41 [*].csv",
    ]
    paths = [f"raw/Members/{name}" for name in names]
    archive_rows = [
        (path, line_no, text)
        for path in paths
        for line_no, text in enumerate(EDGE_CASE_LINES, 1)
    ]
    create_df(spark, "raw_lines", archive_rows).write.parquet(f"{tmp_path}/archive")
    zone = RawZone(spark, str(tmp_path))
    lines_df = spark.read.parquet(f"{tmp_path}/archive")
    with event_log.scans() as scans:
        zone.restore(lines_df)
    assert len(scans) == 2
    assert all("/part-" in path for path in zone.read(MEMBERS).inputFiles())

    expected = sort_rows((path, *fields) for path in paths for fields in EDGE_CASE_ROWS)
    assert (
        collect_rows(zone.read(MEMBERS), "file_path", "member_id", "name") == expected
    )
    assert collect_stream_batches(zone) == [sort_rows(EDGE_CASE_ROWS * len(paths))]
    assert collect_rows(check_file_layouts(lines_df), "data_lines") == [
        (len(EDGE_CASE_ROWS),)
    ] * len(paths)
