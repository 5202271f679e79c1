"""Daily pipeline: clean and load a delivery, run source tests and build the models."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from riskloom.functions.dates import utc_now
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.merge import get_stored_high_water_mark
from riskloom.plans.build import DIMENSIONS, RISK_FACT, ModelBuild
from riskloom.plans.cleaning import CleaningJob
from riskloom.plans.dimensions import SOURCE_TIME_COLUMN
from riskloom.plans.loading import WAREHOUSE_FORMAT, load_datasets
from riskloom.plans.run_log import LOCK_TTL, RunLog, StageRecord, run_lock
from riskloom.sources.cleaned_zone import CleanedZone
from riskloom.sources.delivery import Delivery
from riskloom.sources.raw_zone import RawZone
from riskloom.sources.schemas import DATASETS
from riskloom.storage.warehouse import STAGING, Warehouse


@dataclass(frozen=True)
class DailyPipeline:
    """Daily pipeline for a storage root containing ``raw``, ``cleaned`` and ``warehouse``.

    Models are built in full if the warehouse is empty or ``full_refresh`` is set; otherwise the
    delivery is merged incrementally. With ``strict``, a source test failure fails the build stage
    before any model is modified.
    """

    spark: SparkSession
    root: str
    strict: bool = False
    full_refresh: bool = False
    schema_prefix: str = ""
    lock_lifetime: timedelta = LOCK_TTL
    rules: RiskRules = DEFAULT_RULES

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse under the storage root."""
        return Warehouse.under(self.spark, self.root, self.schema_prefix)

    def run(self, run_id: str, delivery: Delivery | None = None) -> list[StageRecord]:
        """Execute one run attempt, reading from the raw zone unless ``delivery`` is given.

        A stage failure aborts the attempt and propagates the error. Retrying with the same
        ``run_id`` resumes from that stage and preserves the output of completed stages. A retry is
        rejected if a later run has started, because that run overwrites the cleaned datasets, or
        if an option used by a completed stage has changed.
        """
        with run_lock(self.spark, self.root, self.lock_lifetime):
            run_log = RunLog(self.spark, self.root, run_id)
            run_time = run_log.run_time() or run_log.start(self._next_load_time())
            zone = CleanedZone(self.spark, self.root)
            delivery = delivery or RawZone(self.spark, self.root).read
            cleaning_job = CleaningJob(delivery, zone, run_time, self.rules)
            stages = {
                "clean_members": cleaning_job.members,
                "clean_visits": cleaning_job.visits,
                "clean_transactions": cleaning_job.transactions,
                "load": partial(self._load, zone),
                "build": partial(self._build, run_time),
            }
            return run_log.attempt(stages, self._stage_options())

    def rebuild(self, source_schema: str | None = None) -> int:
        """Run only the source tests and model build; return the fact table's row count.

        Uses the sources last loaded under the root by default. With ``source_schema``, reads that
        catalog schema's ``members``, ``visits`` and ``transactions`` tables, which may have been
        loaded externally.
        """
        with run_lock(self.spark, self.root, self.lock_lifetime):
            return self._build(utc_now(), source_schema)

    def _stage_options(self) -> dict[str, str]:
        rules = asdict(self.rules)
        config = {
            name: getattr(self, name)
            for name in ("strict", "full_refresh", "schema_prefix")
        }
        options = {
            "clean_visits": rules,
            "clean_transactions": rules,
            "build": config | rules,
        }
        return {stage: json.dumps(values) for stage, values in options.items()}

    def _next_load_time(self) -> datetime:
        """Return the current time, or just past the latest high-water mark if the clock is behind.

        A delivery with a load time at or below a high-water mark would be silently skipped.
        """
        tables = [model.table(self.warehouse) for model in DIMENSIONS]
        high_water_marks = [
            get_stored_high_water_mark(table, SOURCE_TIME_COLUMN)
            for table in tables
            if table.exists()
        ]
        return max(
            [
                utc_now(),
                *(mark + timedelta(microseconds=1) for mark in high_water_marks),
            ]
        )

    def _register_sources(self) -> None:
        for dataset in DATASETS:
            self.warehouse.register(STAGING, dataset.table)

    def _load(self, zone: CleanedZone) -> int:
        datasets = [(zone.folder(dataset), dataset.table) for dataset in DATASETS]
        target_options = {"path": self.warehouse.folder(STAGING)}
        load_datasets(
            self.spark, datasets, WAREHOUSE_FORMAT, target_options, strict=True
        )
        self._register_sources()
        return sum(
            self.warehouse.table(STAGING, dataset.table).count() for dataset in DATASETS
        )

    def _build(self, run_time: datetime, source_schema: str | None = None) -> int:
        if source_schema:
            table_names = {
                dataset: f"{source_schema}.{dataset.name}" for dataset in DATASETS
            }
        else:
            # Re-register the sources, since the load stage may have used a different catalog.
            self._register_sources()
            table_names = {
                d: self.warehouse.catalog_name(STAGING, d.table) for d in DATASETS
            }
        fact_table = RISK_FACT.table(self.warehouse)
        incremental = fact_table.exists() and not self.full_refresh
        build = ModelBuild(
            self.warehouse, table_names, run_time, incremental, self.rules
        )
        build.run(self.strict, build_unaffected=False)
        return fact_table.count()
