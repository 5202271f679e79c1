"""Daily jobs exposed as named queries over a data directory.

Jobs write to a new directory under the shared checkpoint directory and return the stored output.
To choose the output location, use the underlying classes or the CLI.
"""

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import timestamp_literal, utc_now
from riskloom.operators.columns import union_with_label
from riskloom.operators.history import build_change_feed, apply_scd2_changes
from riskloom.plans import cleaning, dimensions, marts, staging
from riskloom.plans.backfill import backfill, build_monthly_payments
from riskloom.plans.build import (
    DIM_VISITS,
    MEMBER_PROFILE,
    RISK_FACT,
    RISK_LEVEL,
    Model,
    ModelBuild,
    SourceTestsFailed,
)
from riskloom.plans.daily import DailyPipeline
from riskloom.quality.profiles import describe_columns
from riskloom.session import run_in_parallel
from riskloom.sources.cleaned_zone import CleanedZone
from riskloom.sources.data_folder import DataFolder
from riskloom.sources.raw_zone import RawZone
from riskloom.sources.schemas import (
    MEMBER_ATTRIBUTES,
    MEMBERS,
    MONTH_COLUMNS,
    TRANSACTIONS,
    VISITS,
    Dataset,
)
from riskloom.storage.scratch import new_output_path
from riskloom.storage.warehouse import CORE, Warehouse, generate_unique_prefix

# Incremental jobs replay the load history in three runs: one per cutoff, then one up to now.
RUN_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 12, 1))


def _filter_loaded_before(loads: DataFrame, cutoff: datetime) -> DataFrame:
    return loads.filter(F.col("load_time") < timestamp_literal(cutoff))


def _iter_run_snapshots(loads: DataFrame) -> Iterator[DataFrame]:
    yield from (_filter_loaded_before(loads, cutoff) for cutoff in RUN_CUTOFFS)
    yield loads


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, new_output_path(spark, "warehouse"), generate_unique_prefix()
    )


def _create_cleaning_job(spark: SparkSession, data_dir: str) -> cleaning.CleaningJob:
    zone = CleanedZone(spark, new_output_path(spark, "zones"))
    return cleaning.CleaningJob(DataFolder(spark, data_dir).raw, zone, utc_now())


def _restore_raw_zone(spark: SparkSession, data_dir: str) -> RawZone:
    zone = RawZone(spark, new_output_path(spark, "zones"))
    zone.restore(DataFolder(spark, data_dir).raw_lines)
    return zone


def _store(model: Model, rows: DataFrame) -> DataFrame:
    table = model.table(_create_warehouse(rows.sparkSession))
    table.replace(rows)
    return table.read()


def _merge_incrementally(
    data: DataFolder, dataset: Dataset, conform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table = _create_warehouse(data.spark).table(
        CORE, f"dim_{dataset.name}", dataset.partition_by
    )
    for snapshot in _iter_run_snapshots(data.loads[dataset]):
        dimensions.merge_dimension(table, conform(snapshot), dataset.key, utc_now())
    return table.read()


def _refresh_scores(
    warehouse: Warehouse, sources: Mapping[Dataset, DataFrame]
) -> DataFrame:
    ModelBuild(warehouse, sources, utc_now(), incremental=True).build_scores()
    return RISK_FACT.read(warehouse)


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed, standardized members, deduplicated by member ID."""
    job = _create_cleaning_job(spark, data_dir)
    job.members()
    return job.zone.read(MEMBERS)


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid visits with cost flags and member attributes, partitioned by month."""
    job = _create_cleaning_job(spark, data_dir)
    job.members()
    job.visits()
    return job.zone.read(VISITS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid, typed transactions with risk flags, partitioned by month."""
    job = _create_cleaning_job(spark, data_dir)
    job.transactions()
    return job.zone.read(TRANSACTIONS)


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a delivery's CSV files with the three fixed schemas, keeping malformed lines."""
    return _restore_raw_zone(spark, data_dir).read_all()


def clean_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a delivery's CSV files into three datasets and return a per-month manifest."""
    root = _restore_raw_zone(spark, data_dir).root
    cleaning.clean_raw_zone(spark, root, environment="adhoc")
    return cleaning.describe_cleaned_zone(CleanedZone(spark, root))


def stg_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member staging view: the latest record for each member."""
    return staging.stg_members(DataFolder(spark, data_dir).member_loads)


def stg_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit staging view: every loaded row with its bill gap and high-cost flag."""
    return staging.stg_visits(DataFolder(spark, data_dir).visit_loads)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction staging view: every loaded row with its large-payment flag."""
    return staging.stg_transactions(DataFolder(spark, data_dir).txn_loads)


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three staging views and profile their columns."""
    views = staging.staging_views(DataFolder(spark, data_dir).loads)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return union_with_label(
        {name: describe_columns(spark.table(name)) for name in views}, "view_name"
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from CSV files into an empty warehouse and return the risk scores."""
    root = _restore_raw_zone(spark, data_dir).root
    pipeline = DailyPipeline(spark, root, schema_prefix=generate_unique_prefix())
    pipeline.run(utc_now().date().isoformat())
    return RISK_FACT.read(pipeline.warehouse)


def daily_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new delivery into a populated warehouse and return current and previous scores."""
    data = DataFolder(spark, data_dir)
    pipeline = DailyPipeline(
        spark, new_output_path(spark, "zones"), schema_prefix=generate_unique_prefix()
    )
    baseline_df = _refresh_scores(pipeline.warehouse, data.loads)
    pipeline.run(utc_now().date().isoformat(), data.raw)
    previous_scores = baseline_df.select(
        "member_id", F.col("risk_score").alias("previous_score")
    )
    return RISK_FACT.read(pipeline.warehouse).join(previous_scores, "member_id", "left")


def dim_members_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the member dimension using a high-water mark."""
    return _merge_incrementally(
        DataFolder(spark, data_dir), MEMBERS, dimensions.conform_members
    )


def dim_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions so that corrected and re-sent payments replace their earlier versions."""
    data = DataFolder(spark, data_dir)
    return _merge_incrementally(data, TRANSACTIONS, dimensions.conform_transactions)


def dim_visits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visits so that settled and corrected claims replace their earlier versions."""
    return _merge_incrementally(
        DataFolder(spark, data_dir), VISITS, dimensions.conform_visits
    )


def dim_visits_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the visit dimension with derived cost columns and audit timestamps."""
    visits = dimensions.conform_visits(DataFolder(spark, data_dir).visit_loads)
    return _store(DIM_VISITS, dimensions.with_modified_time(visits, utc_now()))


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy member profile, whose spending counts each payment once per visit row."""
    data = DataFolder(spark, data_dir)
    profile = marts.member_profile(data.members, data.visit_loads, data.txn_loads)
    return _store(MEMBER_PROFILE, profile)


def member_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's actual spending and whether the correction changes their risk level."""
    data = DataFolder(spark, data_dir)
    return marts.member_profile_exact(data.member_ids, data.visit_loads, data.txn_loads)


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each member's HIGH, MEDIUM or LOW risk level, based on profile spending and visits."""
    data = DataFolder(spark, data_dir)
    profile = marts.member_profile(data.members, data.visit_loads, data.txn_loads)
    return _store(RISK_LEVEL, marts.risk_level(profile))


def risk_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk fact table: visit totals, payment totals and weighted score per member."""
    data = DataFolder(spark, data_dir)
    fact_df = marts.risk_fact(data.members, data.visit_loads, data.txn_loads, utc_now())
    return _store(RISK_FACT, fact_df)


def risk_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the risk fact table; each run updates dimensions and upserts scores."""
    loads = DataFolder(spark, data_dir).loads
    warehouse = _create_warehouse(spark)
    for cutoff in RUN_CUTOFFS:
        snapshots = {
            dataset: _filter_loaded_before(df, cutoff) for dataset, df in loads.items()
        }
        _refresh_scores(warehouse, snapshots)
    return _refresh_scores(warehouse, loads)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model builds in strict and warn modes, each on its own empty warehouse."""
    sources = DataFolder(spark, data_dir).loads

    def run_build(mode: str) -> DataFrame:
        job = ModelBuild(_create_warehouse(spark), sources, utc_now())
        try:
            return job.run(strict=mode == "strict").describe()
        except SourceTestsFailed as error:
            return error.report.describe()

    strict_df, warn_df = run_in_parallel(
        spark, lambda: run_build("strict"), lambda: run_build("warn")
    )
    return union_with_label({"strict": strict_df, "warn": warn_df}, "mode")


def utilization_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed and paid amounts and total, emergency and high-cost visit counts per member."""
    return marts.utilization_metrics(DataFolder(spark, data_dir).visit_loads)


def spending_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending and total, large, international and suspicious payment counts per member."""
    return marts.spending_metrics(DataFolder(spark, data_dir).payments())


def late_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving payments, rewriting only the affected monthly partitions."""
    loads = DataFolder(spark, data_dir).txn_loads
    cutoff = RUN_CUTOFFS[-1]
    table = _create_warehouse(spark).table(CORE, "payments", MONTH_COLUMNS)
    table.replace(build_monthly_payments(_filter_loaded_before(loads, cutoff)))
    return backfill(
        table, loads.filter(F.col("load_time") >= timestamp_literal(cutoff))
    )


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of member attributes, with a validity period per version."""
    loads = DataFolder(spark, data_dir).member_loads
    cutoff = RUN_CUTOFFS[0]
    table = _create_warehouse(spark).table(CORE, "member_history")
    for batch in (
        _filter_loaded_before(loads, cutoff),
        loads.filter(F.col("load_time") >= timestamp_literal(cutoff)),
    ):
        apply_scd2_changes(table, batch, MEMBERS.key, MEMBER_ATTRIBUTES)
    return table.read()


def member_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feed of member attribute changes between loads for downstream consumers."""
    return build_change_feed(
        DataFolder(spark, data_dir).member_loads, MEMBERS.key, MEMBER_ATTRIBUTES
    )
