"""Model build: run source tests, then build the views, dimensions, profile and marts."""

import logging
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.dates import timestamp_literal
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.columns import create_literal_df, lower_case_columns
from riskloom.operators.merge import merge_into
from riskloom.plans import dimensions, marts, staging
from riskloom.quality.source_tests import run_source_tests
from riskloom.session import run_in_parallel
from riskloom.sources.schemas import (
    DATASETS,
    MEMBERS,
    MONTH_COLUMNS,
    TRANSACTIONS,
    VISITS,
    Dataset,
)
from riskloom.storage.table import StoredTable
from riskloom.storage.warehouse import AUDIT, CORE, MART, STAGING, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A warehouse view or table, with its direct and transitive source dependencies."""

    name: str
    layer: str
    sources: tuple[Dataset, ...]
    partition_by: tuple[str, ...] = ()

    def table(self, warehouse: Warehouse) -> StoredTable:
        """Return the table that backs a non-staging model."""
        return warehouse.table(self.layer, self.name, self.partition_by)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the built model as a DataFrame."""
        if self.layer == STAGING:
            spark = warehouse.spark
            catalog_name = warehouse.catalog_name(self.layer, self.name)
            is_persistent = spark.catalog.tableExists(catalog_name)
            return spark.table(
                catalog_name if is_persistent else warehouse.prefix + self.name
            )
        return self.table(warehouse).read()


STG_MEMBERS = Model("stg_members", STAGING, (MEMBERS,))
STG_VISITS = Model("stg_visits", STAGING, (VISITS,))
STG_TRANSACTIONS = Model("stg_transactions", STAGING, (TRANSACTIONS,))
DIM_MEMBERS = Model("dim_members", CORE, (MEMBERS,))
DIM_VISITS = Model("dim_visits", CORE, (VISITS,))
DIM_TRANSACTIONS = Model("dim_transactions", CORE, (TRANSACTIONS,), MONTH_COLUMNS)
MEMBER_PROFILE = Model("member_profile", CORE, DATASETS)
RISK_LEVEL = Model("risk_level", MART, DATASETS)
RISK_FACT = Model("risk_fact", MART, DATASETS)

VIEWS = (STG_MEMBERS, STG_VISITS, STG_TRANSACTIONS)
DIMENSIONS = (DIM_MEMBERS, DIM_VISITS, DIM_TRANSACTIONS)
STORED_MODELS = (*DIMENSIONS, MEMBER_PROFILE, RISK_LEVEL, RISK_FACT)
MODELS = (*VIEWS, *STORED_MODELS)


@dataclass(frozen=True)
class BuildReport:
    """Build result: the sources that failed a test and the models that were built."""

    warehouse: Warehouse
    failed_sources: frozenset[str]
    built: tuple[Model, ...]

    def describe(self) -> DataFrame:
        """Return one row per model with its status and, if it was built, its row count."""
        skipped = [
            (m.name, m.layer, "skipped", None) for m in MODELS if m not in self.built
        ]
        jobs = [partial(self._built_row, model) for model in self.built]
        spark = self.warehouse.spark
        schema = "model string, layer string, status string, row_count bigint"
        return create_literal_df(spark, run_in_parallel(spark, *jobs) + skipped, schema)

    def _built_row(self, model: Model) -> tuple:
        return model.name, model.layer, "built", model.read(self.warehouse).count()


class SourceTestsFailed(RuntimeError):
    """Raised when a strict build skips models because source tests failed."""

    def __init__(self, report: BuildReport) -> None:
        super().__init__(
            f"source tests failed for {', '.join(sorted(report.failed_sources))}"
        )
        self.report = report


class ModelBuild:
    """Builds the warehouse models from the three source datasets.

    A full build overwrites every table and keeps all visit and transaction rows, including
    duplicates. An incremental build upserts members, transactions and the fact table by key and
    never deletes. The visit dimension, member profile and risk levels are always rebuilt from the
    sources.

    Each source is either a catalog table name or a DataFrame. A catalog table gets a persistent
    staging view that is visible to all sessions; a DataFrame can only have a temporary view.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Mapping[Dataset, str | DataFrame],
        run_time: datetime,
        incremental: bool = False,
        rules: RiskRules = DEFAULT_RULES,
    ) -> None:
        self.warehouse = warehouse
        self._names = {
            dataset: name for dataset, name in sources.items() if isinstance(name, str)
        }
        catalog_dfs = {
            d: lower_case_columns(warehouse.spark.table(n))
            for d, n in self._names.items()
        }
        self.sources = {**sources, **catalog_dfs}
        self.run_time = run_time
        self.incremental = incremental
        self.rules = rules
        self._tables = {model: model.table(warehouse) for model in STORED_MODELS}

    def run(self, strict: bool = False, build_unaffected: bool = True) -> BuildReport:
        """Run source tests and build the models, committing only after all tables are written.

        Test failures only log a warning unless ``strict`` is set. A strict build raises
        ``SourceTestsFailed`` immediately or, with ``build_unaffected``, after building the models
        that do not depend on a failed source.
        """
        failed_sources = self.test_sources()
        blocked_sources = failed_sources if strict else frozenset()
        if blocked_sources and not build_unaffected:
            raise SourceTestsFailed(BuildReport(self.warehouse, failed_sources, ()))
        models = tuple(
            m for m in MODELS if blocked_sources.isdisjoint(s.name for s in m.sources)
        )
        with ExitStack() as commit_stack:
            for table in self._tables.values():
                commit_stack.enter_context(table.held_back())
            jobs = (
                partial(self.build_levels, models),
                partial(self.build_scores, models),
            )
            run_in_parallel(self.warehouse.spark, *jobs)
        for model in models:
            if model in STORED_MODELS:
                self.warehouse.register(model.layer, model.name)

        report = BuildReport(self.warehouse, failed_sources, models)
        if blocked_sources:
            raise SourceTestsFailed(report)
        return report

    def test_sources(self) -> frozenset[str]:
        """Run source tests, store the results and return the names of the failing datasets."""
        results_table = self.warehouse.table(AUDIT, "source_tests")
        results_df = run_source_tests(self.sources)
        results_table.replace(
            results_df.withColumn("run_time", timestamp_literal(self.run_time))
        )
        failures = results_table.read().filter("status = 'fail'").collect()
        for test in failures:
            message = "source test %s of %s.%s found %d failures"
            log.warning(
                message, test.test_name, test.dataset, test.column_name, test.failures
            )
        return frozenset(test.dataset for test in failures)

    def build_levels(self, models: Collection[Model] = MODELS) -> None:
        """Build the staging views, then the member profile, then the risk levels."""
        views = staging.staging_views(self.sources, self.rules)
        for model in (model for model in VIEWS if model in models):
            (dataset,) = model.sources
            if dataset in self._names:
                query = staging.build_view_sql(
                    dataset, self._names[dataset], self.rules
                )
                self.warehouse.create_view(STAGING, model.name, query)
            else:
                views[model.name].createOrReplaceTempView(
                    self.warehouse.prefix + model.name
                )
        profile_table = self._tables[MEMBER_PROFILE]
        if MEMBER_PROFILE in models:
            profile_table.replace(
                marts.member_profile(*[views[model.name] for model in VIEWS])
            )
        if RISK_LEVEL in models:
            self._tables[RISK_LEVEL].replace(
                marts.risk_level(profile_table.read(), self.rules)
            )

    def build_scores(self, models: Collection[Model] = MODELS) -> None:
        """Update the three dimensions, then build the risk fact table."""
        jobs = [partial(self._update_dimension, m) for m in DIMENSIONS if m in models]
        run_in_parallel(self.warehouse.spark, *jobs)
        if RISK_FACT not in models:
            return
        members, visits, transactions = (
            self._tables[model].read() for model in DIMENSIONS
        )
        scores = marts.risk_fact(
            members, visits, transactions, self.run_time, self.rules
        )
        fact_table = self._tables[RISK_FACT]
        if self.incremental:
            merge_into(
                fact_table, scores, MEMBERS.key, check_keys=False, keys_from=members
            )
        else:
            fact_table.replace(scores)

    def _update_dimension(self, model: Model) -> None:
        (dataset,) = model.sources
        source = self.sources[dataset]
        if dataset == VISITS:
            df = dimensions.conform_visits(source, self.rules)
        elif dataset == TRANSACTIONS:
            df = dimensions.conform_transactions(source, self.rules)
        else:
            members = source if self.incremental else staging.stg_members(source)
            df = dimensions.conform_members(members)

        if self.incremental and dataset != VISITS:
            dimensions.merge_dimension(
                self._tables[model], df, dataset.key, self.run_time
            )
        else:
            self._tables[model].replace(
                dimensions.with_modified_time(df, self.run_time)
            )
