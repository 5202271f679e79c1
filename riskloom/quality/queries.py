"""Data quality checks exposed as named queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import utc_now
from riskloom.operators.columns import union_with_label
from riskloom.plans import cleaning
from riskloom.quality import delivery, loads
from riskloom.quality.profiles import profile_raw_columns
from riskloom.quality.source_tests import run_source_tests
from riskloom.sources.data_folder import DataFolder
from riskloom.sources.delivery import (
    is_valid_event,
    parse_members,
    parse_transactions,
    parse_visits,
)
from riskloom.sources.schemas import DATASETS, MEMBERS, TRANSACTIONS, VISITS
from riskloom.storage.scratch import new_output_path


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null and uniqueness tests on a delivery, before and after cleaning."""
    read_raw = DataFolder(spark, data_dir).raw
    run_time = utc_now()
    parsed = {
        MEMBERS: parse_members(read_raw(MEMBERS)),
        VISITS: parse_visits(read_raw(VISITS)),
        TRANSACTIONS: parse_transactions(read_raw(TRANSACTIONS)),
    }
    # Skip the enrichment join, since it doesn't change any tested column.
    cleaned = {
        MEMBERS: cleaning.clean_members(read_raw(MEMBERS), run_time),
        VISITS: parsed[VISITS].filter(is_valid_event("visit_date")),
        TRANSACTIONS: cleaning.clean_transactions(read_raw(TRANSACTIONS), run_time),
    }
    results_by_layer = {
        "parsed": run_source_tests(parsed),
        "cleaned": run_source_tests(cleaned),
    }
    return union_with_label(results_by_layer, "layer")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected visits and transactions for repair, with their rejection reasons."""
    return delivery.quarantine(
        DataFolder(spark, data_dir).raw, new_output_path(spark, "zones")
    )


def unparsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ids, dates, amounts and flags that fail to parse, grouped by format."""
    read_raw = DataFolder(spark, data_dir).raw
    return union_with_label(
        {d.name: delivery.count_unparsed_values(read_raw(d)) for d in DATASETS},
        "dataset",
    )


def member_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conflicting member attribute values discarded during deduplication."""
    return delivery.find_member_conflicts(DataFolder(spark, data_dir).raw(MEMBERS))


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header and per-line field counts against its dataset's schema."""
    return delivery.check_file_layouts(DataFolder(spark, data_dir).raw_lines)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the raw zone and the risk fact table."""
    return delivery.reconcile(DataFolder(spark, data_dir).raw)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: missing values, padding, cardinality, maximum length and mode."""
    read_raw = DataFolder(spark, data_dir).raw
    return union_with_label(
        {f"raw_{d.name}": profile_raw_columns(read_raw(d)) for d in DATASETS},
        "table_name",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate visit and transaction ids as repeats, corrections or same-load conflicts."""
    history = DataFolder(spark, data_dir).loads
    duplicates = {
        d.name: loads.duplicate_keys(history[d], d.key) for d in (VISITS, TRANSACTIONS)
    }
    return union_with_label(duplicates, "dataset")


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and total amount of events whose member was unknown at load time."""
    data = DataFolder(spark, data_dir)
    return loads.find_orphan_events(data.member_loads, data.events)


def incremental_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load's high-water mark, inserted and replaced keys, and resulting table size."""
    return loads.audit_merges(DataFolder(spark, data_dir).loads)


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a missing load or a row count far above or below the recent baseline."""
    return loads.check_load_volumes(DataFolder(spark, data_dir).loads)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event arrival lag to determine when a month's data is complete."""
    return loads.compute_arrival_lags(DataFolder(spark, data_dir).events)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in each category's payment amounts, which would affect risk scores."""
    return loads.amount_drift(DataFolder(spark, data_dir).txn_loads)


def merchant_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchants that cleaning flags as suspicious but the risk score misses."""
    return loads.merchant_rule_gap(DataFolder(spark, data_dir).txn_loads)
