"""Streaming ingestion jobs: cleaning, upserts and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.dates import year_and_month
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.dedupe import latest_per_key
from riskloom.operators.joins import equi_join, fits_broadcast
from riskloom.operators.merge import collect_partitions, semi_join_on_key
from riskloom.plans.cleaning import clean_transactions
from riskloom.plans.dimensions import (
    SOURCE_TIME_COLUMN,
    conform_members,
    null_key_table,
)
from riskloom.sources.cleaned_zone import CleanedZone
from riskloom.sources.schemas import MEMBERS, TRANSACTIONS
from riskloom.storage.table import StoredTable
from riskloom.streaming.sinks import append_to_folder, update_table


def ingest_transactions(
    raw: DataFrame, zone: CleanedZone, rules: RiskRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Clean raw transactions and append them to the cleaned zone, including late arrivals."""
    processed_at = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    cleaned = clean_transactions(raw, processed_at, rules)
    return append_to_folder(
        cleaned, zone.folder(TRANSACTIONS), TRANSACTIONS.partition_by
    )


def upsert_members(members: DataFrame, dimension: StoredTable) -> DataStreamWriter:
    """Upsert each member's latest row regardless of arrival order; quarantine null-key rows."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        null_key_table(dimension).append(
            batch.filter(F.col(MEMBERS.key).isNull()), batch_id
        )
        if dimension.exists():
            batch = semi_join_on_key(dimension.read(), batch, MEMBERS.key).unionByName(
                batch
            )
        dimension.upsert(
            latest_per_key(batch, MEMBERS.key, SOURCE_TIME_COLUMN),
            [MEMBERS.key],
            batch_id,
        )

    return update_table(conform_members(members), dimension, process_batch)


def deduplicate_payments(
    transactions: DataFrame, target: StoredTable
) -> DataStreamWriter:
    """Append each payment version once to a month-partitioned table, keeping all null-key rows.

    Duplicates can arrive arbitrarily late, so a watermark could never safely evict state. Batches
    are deduplicated against the target table instead. Duplicates share a transaction date, so only
    the month partitions present in the batch are read.
    """
    dedupe_columns = TRANSACTIONS.raw_columns
    has_key = F.col(TRANSACTIONS.key).isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.filter(has_key).distinct()
        if target.exists():
            existing = (
                target.read(collect_partitions(batch, target))
                .filter(has_key)
                .select(*dedupe_columns)
            )
            if fits_broadcast(keys := batch.select(TRANSACTIONS.key)):
                existing = equi_join(
                    existing, F.broadcast(keys), [TRANSACTIONS.key], "left_semi"
                )
            new_rows = equi_join(
                new_rows, existing, dedupe_columns, "left_anti", null_safe=True
            )
        target.append(new_rows.unionByName(batch.filter(~has_key)), batch_id)

    return update_table(
        transactions.select(*dedupe_columns, *year_and_month("txn_date")),
        target,
        process_batch,
    )
