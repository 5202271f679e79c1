import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import discover_queries
from riskloom.session import build_session, session_settings
from tests.awkward import write_edge_case_tables
from tests.event_log import LABEL_PROPERTY, EventLog, event_log_settings
from tests.tables import write_data_folder

# Force small tables to execute like large ones, with shuffle joins and many partitions.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Run named queries on the edge-case tables without auto-broadcast and in a time zone with DST.
EDGE_CASE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

# The tests run thousands of tiny jobs and writes, so favor JVM startup time over peak throughput.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "riskloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            **event_log_settings(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def event_log(spark: SparkSession) -> EventLog:
    return EventLog(spark)


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """A data folder of realistic tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small data folder of edge cases: nulls, ties, duplicates and hot keys."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder whose tables have no rows."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Futures of each query's DataFrame and rows, keyed by the selected ``(name, tables)`` cases.

    Queries run in the background during other tests, since one small job leaves most cores idle.
    """

    def run_query(
        name: str, tables: str, spark: SparkSession, folder: str
    ) -> tuple[DataFrame, pa.Table]:
        session = spark.newSession()
        session.conf.set(LABEL_PROPERTY, f"{name} on {tables}")
        with session_settings(
            session, EDGE_CASE_SETTINGS if tables == "awkward_tables" else {}
        ):
            result = discover_queries()[name](session, folder)
            return result, result.toArrow()

    params = [
        test.callspec.params
        for test in request.session.items
        if hasattr(test, "callspec")
    ]
    cases = [
        (case["name"], case["tables"])
        for case in params
        if set(case) == {"name", "tables"}
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    get_fixture = request.getfixturevalue
    yield {
        (name, tables): pool.submit(
            run_query, name, tables, get_fixture("spark"), get_fixture(tables)
        )
        for name, tables in dict.fromkeys(cases)
        if tables != "sample_tables" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)
