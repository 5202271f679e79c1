"""Capture physical plans from the Spark event log, including writes and streaming micro-batches."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from riskloom.session import session_settings

# Test-only session config key, which Spark logs with each SQL execution.
LABEL_PROPERTY = "riskloom.test.label"

EXCLUDED_EVENTS = (
    *("TaskStart", "TaskEnd", "StageSubmitted", "StageCompleted", "JobStart", "JobEnd"),
    *(
        "SQLAdaptiveExecutionUpdate",
        "SQLAdaptiveSQLMetricUpdates",
        "DriverAccumUpdates",
    ),
)


def event_log_settings(folder: Path) -> dict[str, str]:
    """Return the Spark settings needed to write the log that ``EventLog`` reads."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"SparkListener{e}" for e in EXCLUDED_EVENTS
        ),
        "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "500",
    }


class EventLog:
    """Incrementally reads a running application's event log."""

    def __init__(self, spark: SparkSession) -> None:
        (self._path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
        self._spark = spark
        self._read = 0
        self._plans = defaultdict(list)

    def plans(self, label: str) -> list[str]:
        """Return the physical plan of each execution started with this ``LABEL_PROPERTY`` value."""
        self._spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with self._path.open("rb") as log:
            log.seek(self._read)
            while (line := log.readline()).endswith(b"\n"):
                self._read, event = self._read + len(line), json.loads(line)
                if event["Event"].endswith("SQLExecutionStart"):
                    event_label = event["modifiedConfigs"].get(LABEL_PROPERTY)
                    self._plans[event_label].append(event["physicalPlanDescription"])
        return self._plans[label]

    @contextmanager
    def scans(self) -> Iterator[list[str]]:
        """Yield a list that is populated on exit with the block's ``FileScan`` plan lines."""
        label, scans = uuid4().hex, []
        with session_settings(self._spark, {LABEL_PROPERTY: label}):
            yield scans
        scans += [
            line
            for line in "\n".join(self.plans(label)).splitlines()
            if "FileScan" in line
        ]
