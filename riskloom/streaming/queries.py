"""Named queries that replay a data folder through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_now
from riskloom.plans.cleaning import clean_transactions
from riskloom.sources.cleaned_zone import CleanedZone
from riskloom.sources.data_folder import DataFolder
from riskloom.sources.raw_zone import RawZone
from riskloom.sources.schemas import MONTH_COLUMNS, TRANSACTIONS
from riskloom.storage.scratch import new_output_path
from riskloom.storage.table import StoredTable
from riskloom.streaming import alerts, confirmations, ingest, totals
from riskloom.streaming.replay import NUM_DELIVERIES, Replay, replay_files


def _replay_loads(*loads: DataFrame) -> Replay:
    folder = new_output_path(loads[0].sparkSession, "replay")
    return Replay(folder, *[(df, "load_time") for df in loads])


def _create_table(
    spark: SparkSession, name: str, partition_by: tuple[str, ...] = ()
) -> StoredTable:
    return StoredTable(spark, new_output_path(spark, name), partition_by)


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction files as they land in the raw zone, avoiding a daily full reload."""
    root = new_output_path(spark, "zones")
    lines = DataFolder(spark, data_dir).raw_lines
    staging_zone = RawZone(spark, f"{root}/waiting")
    raw_zone = RawZone(spark, root)
    is_transaction_file = F.col("file_path").startswith(f"raw/{TRANSACTIONS.folder}/")
    staging_zone.restore(lines.filter(is_transaction_file), lots=NUM_DELIVERIES)
    raw_zone.make_folders()

    raw_stream = raw_zone.stream(TRANSACTIONS)
    cleaned_zone = CleanedZone(spark, root)
    writer = ingest.ingest_transactions(raw_stream, cleaned_zone)
    replay_files(
        spark,
        *[zone.restored_folder(TRANSACTIONS) for zone in (staging_zone, raw_zone)],
        writer,
    )
    schema = clean_transactions(raw_stream, utc_now()).schema
    return spark.read.schema(schema).parquet(cleaned_zone.folder(TRANSACTIONS))


def stream_visit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly visit costs by gender and income bracket."""
    data = DataFolder(spark, data_dir)
    table = _create_table(spark, "visit_costs")
    replay = _replay_loads(data.visit_loads.select(*totals.COST_COLUMNS, "load_time"))
    replay.run(totals.visit_costs(*replay.streams, data.members, table))
    return table.read().drop("billed_cents")


def stream_dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming member rows without letting a late-arriving row overwrite a newer one."""
    table = _create_table(spark, "dim_members")
    replay = _replay_loads(DataFolder(spark, data_dir).member_loads)
    replay.run(ingest.upsert_members(*replay.streams, table))
    return table.read()


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream so that each payment version is emitted once."""
    table = _create_table(spark, "payment_versions", MONTH_COLUMNS)
    replay = _replay_loads(DataFolder(spark, data_dir).txn_loads)
    replay.run(ingest.deduplicate_payments(*replay.streams, table))
    return table.read().drop(*MONTH_COLUMNS)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each member's risk score from the combined visit and transaction streams."""
    data = DataFolder(spark, data_dir)
    table = _create_table(spark, "risk_scores")
    replay = _replay_loads(
        data.visit_loads.select(*totals.SCORED_VISIT_COLUMNS),
        data.txn_loads.select(*totals.SCORED_PAYMENT_COLUMNS),
    )
    replay.run(totals.risk_scores(*replay.streams, table))
    return table.read()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per member, at the load in which they first meet the high-risk rule."""
    data = DataFolder(spark, data_dir)
    table = _create_table(spark, "risk_alerts")
    replay = _replay_loads(
        data.visit_loads.select(*alerts.VISIT_COLUMNS),
        data.txn_loads.select(*alerts.PAYMENT_COLUMNS),
    )
    replay.run(alerts.risk_alerts(*replay.streams, table))
    return table.read()


def stream_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly spend by category, counting late rows for closed weeks separately."""
    table = _create_table(spark, "weekly_spend")
    replay = _replay_loads(DataFolder(spark, data_dir).txn_loads)
    replay.run(*totals.weekly_spend(*replay.streams, table, f"{table.path}_late_rows"))
    return table.read()


def stream_confirmed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the payment and review streams to report fraud confirmed within 30 days."""
    data = DataFolder(spark, data_dir)
    table = _create_table(spark, "confirmed_fraud")
    payments = data.txn_loads.select(*confirmations.PAYMENT_COLUMNS)
    replay = Replay(
        new_output_path(spark, "replay"),
        (payments, "load_time"),
        (data.fraud_reviews, "reviewed_at"),
    )
    replay.run(confirmations.confirmed_fraud(*replay.streams, table))
    return table.read()
