"""File-based log of stage outcomes, which allows another process to resume a run."""

import logging
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage.files import Files

log = logging.getLogger(__name__)

DONE = "done"
REUSED = "reused"
FAILED = "failed"
NOT_RUN = "not_run"

START_FILE_FORMAT = "started-%Y%m%dT%H%M%S.%f.json"

# An active run renews its lock at this interval. A lock that is not renewed within the TTL is
# treated as stale, left behind by a killed process.
LOCK_RENEWAL_INTERVAL = timedelta(minutes=1)
LOCK_TTL = timedelta(hours=1)


class RunInProgress(RuntimeError):
    """Another run holds the lock."""


class RunSuperseded(RuntimeError):
    """An unfinished run can't be resumed because a later run has started."""


class RunOptionsChanged(RuntimeError):
    """A run can't be resumed because a completed stage used different options."""


@contextmanager
def run_lock(
    spark: SparkSession,
    root: str,
    lifetime: timedelta = LOCK_TTL,
    renewal: timedelta = LOCK_RENEWAL_INTERVAL,
) -> Iterator[None]:
    """Hold an exclusive lock on a storage root, renewing it for the duration of the run.

    Each run writes its own lock file before checking for others. Two concurrent runs may both
    abort, but they never both proceed, and atomic file creation is not required.
    """
    files, lock_dir = Files(spark), f"{root}/locks"
    with files.marker(lock_dir, renewal.total_seconds()) as own_lock:
        mtimes = files.modification_times(lock_dir)
        for name, mtime in mtimes.items():
            if (
                name != own_lock
                and max(mtimes[own_lock] - mtime, 0) < lifetime.total_seconds()
            ):
                raise RunInProgress(f"another run holds {lock_dir}/{name}")
        yield


@dataclass(frozen=True)
class StageRecord:
    """The outcome of a stage in one attempt. ``row_count`` is the number of output rows."""

    attempt: int
    stage: str
    status: str
    row_count: int | None = None
    error: str | None = None
    options: str | None = None


class RunLog:
    """A run's log, stored as one JSON file per attempt and stage in ``<root>/runs/<run_id>``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str) -> None:
        if not re.fullmatch(r"\w[\w.-]*", run_id):
            raise ValueError(
                f"a run id is made of letters, digits, dots and dashes: {run_id!r}"
            )
        self._spark = spark
        self._files = Files(spark)
        self._all_runs = f"{root}/runs"
        self._folder = f"{root}/runs/{run_id}"

    def run_time(self) -> datetime | None:
        """Return the run timestamp set by the first attempt, or None if the run hasn't started."""
        return self._latest_start(self._folder, "started-*")

    def start(self, min_run_time: datetime) -> datetime:
        """Record the timestamp shared by all attempts, ensuring it is later than any other run's."""
        previous_start = (
            self._latest_start(self._all_runs, "*/started-*") or datetime.min
        )
        run_time = max(min_run_time, previous_start + timedelta(microseconds=1))
        self._files.write_json(
            f"{self._folder}/{run_time:{START_FILE_FORMAT}}", run_time.isoformat()
        )
        return run_time

    def _latest_start(self, folder: str, pattern: str) -> datetime | None:
        names = [posixpath.basename(path) for path in self._files.find(folder, pattern)]
        return datetime.strptime(max(names), START_FILE_FORMAT) if names else None

    def records(self) -> list[StageRecord]:
        """Return all stage records, ordered by attempt and stage position."""
        paths = self._files.find(self._folder, "stages/[0-9]*.json")
        return [
            StageRecord(**self._files.read_json(f"{self._folder}/{path}"))
            for path in paths
        ]

    def read(self) -> DataFrame:
        """Read all stage records as a DataFrame."""
        schema = (
            "attempt int, stage string, status string, row_count bigint, error string"
        )
        return self._spark.read.schema(schema).json(f"{self._folder}/stages")

    def attempt(
        self,
        stages: Mapping[str, Callable[[], int]],
        options: Mapping[str, str] | None = None,
    ) -> list[StageRecord]:
        """Run the stages in order, skipping those completed by a previous attempt.

        The first failure is logged and raised without retry, and later stages are not run.
        ``options`` describes what each stage's output depends on, and must be unchanged for
        completed stages.
        """
        history, options = self.records(), options or {}
        for record in history:
            if record.status == DONE and record.options not in (
                None,
                options.get(record.stage),
            ):
                message = (
                    f"{record.stage} of {self._folder} was done with {record.options}"
                )
                raise RunOptionsChanged(
                    f"{message}; use another run id for other options"
                )
        attempt_no = 1 + max((record.attempt for record in history), default=0)
        completed = {
            record.stage: record.row_count
            for record in history
            if record.status == DONE
        }
        is_latest = self.run_time() == self._latest_start(self._all_runs, "*/started-*")
        if not is_latest and not completed.keys() >= stages.keys():
            raise RunSuperseded(f"a later run has started since {self._folder} stopped")

        records, failure = [], None
        for position, (stage, run_stage) in enumerate(stages.items(), start=1):
            if failure:
                record = StageRecord(attempt_no, stage, NOT_RUN)
            elif stage in completed:
                record = StageRecord(attempt_no, stage, REUSED, completed[stage])
            else:
                try:
                    record = StageRecord(
                        attempt_no, stage, DONE, run_stage(), options=options.get(stage)
                    )
                except Exception as error:
                    record, failure = (
                        StageRecord(attempt_no, stage, FAILED, error=str(error)),
                        error,
                    )
            path = f"{self._folder}/stages/{attempt_no:04d}-{position:02d}-{stage}.json"
            self._files.write_json(path, asdict(record))
            log.info("attempt %d, stage %s: %s", attempt_no, stage, record.status)
            records.append(record)
        if failure:
            raise failure
        return records
