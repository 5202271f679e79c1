"""Cleaning job: parse a delivery's raw strings into typed, standardized and flagged datasets."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.basic import flag, zero_if_null
from riskloom.functions.dates import timestamp_literal, utc_now, year_and_month
from riskloom.functions.money import money_sum
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.columns import union_with_label
from riskloom.operators.dedupe import first_per_key
from riskloom.operators.joins import single_pass_join
from riskloom.plans.run_log import run_lock
from riskloom.session import run_in_parallel
from riskloom.sources.cleaned_zone import CleanedZone
from riskloom.sources.delivery import (
    Delivery,
    is_valid_event,
    parse_members,
    parse_transactions,
    parse_visits,
)
from riskloom.sources.raw_zone import RawZone
from riskloom.sources.schemas import (
    MEMBERS,
    MONTH_COLUMNS,
    TRANSACTIONS,
    VISITS,
    Dataset,
)

log = logging.getLogger(__name__)

# Member attributes joined onto each cleaned visit.
VISIT_ENRICHMENT_COLUMNS = ("age", "gender", "income_bracket")


def cost_columns(rules: RiskRules) -> list[Column]:
    """Return the derived visit columns ``bill_gap`` and ``is_high_cost``."""
    return [
        (F.col("billed_amt") - F.col("paid_amt")).alias("bill_gap"),
        flag(rules.is_high_cost()).alias("is_high_cost"),
    ]


def clean_members(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Parse members and deduplicate by member ID, keeping the row that sorts first.

    A null ID is treated like any other key.
    """
    return first_per_key(parse_members(raw_df), ["member_id"]).select(
        "*",
        timestamp_literal(run_time).alias("load_time"),
        F.year("join_date").alias("join_year"),
    )


def clean_visits(
    raw_df: DataFrame,
    members: DataFrame,
    run_time: datetime,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Return valid visits, enriched with cost flags and cleaned member attributes."""
    visits = (
        parse_visits(raw_df)
        .filter(is_valid_event("visit_date"))
        .select(
            "*", *cost_columns(rules), timestamp_literal(run_time).alias("load_time")
        )
    )
    member_attributes = members.select("member_id", *VISIT_ENRICHMENT_COLUMNS)
    enriched_df = single_pass_join(visits, member_attributes, ["member_id"], "left")
    return enriched_df.select("*", *year_and_month("visit_date"))


def clean_transactions(
    raw_df: DataFrame, run_time: datetime | Column, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid transactions with risk flags.

    Streaming callers pass a timestamp column as ``run_time``.
    """
    load_time = (
        timestamp_literal(run_time) if isinstance(run_time, datetime) else run_time
    )
    return (
        parse_transactions(raw_df)
        .filter(is_valid_event("txn_date"))
        .select(
            "*",
            flag(rules.is_large_payment()).alias("is_large_txn"),
            load_time.alias("load_time"),
            flag(rules.has_suspicious_word()).alias("merchant_flag"),
            *year_and_month("txn_date"),
        )
    )


@dataclass(frozen=True)
class CleaningJob:
    """Cleans one delivery into a cleaned zone. Each step returns the number of rows written."""

    delivery: Delivery
    zone: CleanedZone
    run_time: datetime
    rules: RiskRules = DEFAULT_RULES

    def members(self) -> int:
        """Publish the cleaned members."""
        return self.zone.publish(
            MEMBERS, clean_members(self.delivery(MEMBERS), self.run_time)
        )

    def visits(self) -> int:
        """Publish the cleaned visits, enriched from the previously published members."""
        members = self.zone.read(MEMBERS)
        visits = clean_visits(self.delivery(VISITS), members, self.run_time, self.rules)
        return self.zone.publish(VISITS, visits)

    def transactions(self) -> int:
        """Publish the cleaned transactions."""
        transactions = clean_transactions(
            self.delivery(TRANSACTIONS), self.run_time, self.rules
        )
        return self.zone.publish(TRANSACTIONS, transactions)

    def run(self) -> dict[str, int]:
        """Publish all three datasets and return their row counts."""
        (member_count, visit_count), txn_count = run_in_parallel(
            self.zone.spark, lambda: (self.members(), self.visits()), self.transactions
        )
        return {
            MEMBERS.name: member_count,
            VISITS.name: visit_count,
            TRANSACTIONS.name: txn_count,
        }


def clean_raw_zone(
    spark: SparkSession, root: str, environment: str, rules: RiskRules = DEFAULT_RULES
) -> dict[str, int]:
    """Clean the CSV files under ``<root>/raw`` into ``<root>/cleaned``; return the row counts.

    Acquires the run lock on ``root``, since a daily run overwrites the same directories.
    """
    log.info("cleaning the raw zone under %s for environment %s", root, environment)
    job = CleaningJob(
        RawZone(spark, root).read, CleanedZone(spark, root), utc_now(), rules
    )
    with run_lock(spark, root):
        return job.run()


def describe_cleaned_zone(zone: CleanedZone) -> DataFrame:
    """Return a manifest of the cleaned zone with counts and totals per dataset and month."""
    counts = [
        F.count("*").alias("row_count"),
        F.count_distinct("member_id").alias("member_count"),
    ]

    def agg_by_month(
        dataset: Dataset, amount_col: str, flag_col: str, *extra_aggs: Column
    ) -> DataFrame:
        total = zero_if_null(money_sum(amount_col)).alias("total_amount")
        grouped = zone.read(dataset).groupBy(*MONTH_COLUMNS)
        return grouped.agg(
            *counts, total, F.sum(flag_col).alias("flagged_rows"), *extra_aggs
        )

    # Gender is never null for a cleaned member, so this counts the visits that matched in the join.
    enriched_count = F.count("gender").alias("enriched_rows")
    return union_with_label(
        {
            VISITS.name: agg_by_month(
                VISITS, "billed_amt", "is_high_cost", enriched_count
            ),
            TRANSACTIONS.name: agg_by_month(TRANSACTIONS, "amount", "merchant_flag"),
            MEMBERS.name: zone.read(MEMBERS).agg(*counts),
        },
        "dataset",
    )
