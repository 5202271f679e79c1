"""Non-materialized staging views that project each source onto a fixed set of columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import flag
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.dedupe import latest_per_key
from riskloom.plans.cleaning import cost_columns
from riskloom.sources.schemas import (
    MEMBER_ATTRIBUTES,
    MEMBERS,
    TRANSACTIONS,
    VISITS,
    Dataset,
)


def select_member_columns(source: DataFrame) -> DataFrame:
    """Select the member columns used by the models."""
    return source.select("member_id", *MEMBER_ATTRIBUTES, "load_time")


def select_visit_columns(
    source: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Select the visit columns used by the models, including the derived cost columns."""
    return source.select(
        "visit_id",
        "member_id",
        "visit_date",
        "diagnosis",
        "billed_amt",
        "paid_amt",
        "provider",
        "is_emergency",
        "claim_status",
        *cost_columns(rules),
        "load_time",
    )


def stg_members(source: DataFrame) -> DataFrame:
    """Return the latest record for each member."""
    return latest_per_key(select_member_columns(source), MEMBERS.key)


def stg_visits(source: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return all visit rows, with ``visit_date`` cast to a yyyy-MM-dd string."""
    return select_visit_columns(source, rules).withColumn(
        "visit_date", F.col("visit_date").cast("string")
    )


def stg_transactions(source: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return all transaction rows, with an ``is_large_txn`` flag."""
    is_large = flag(rules.is_large_payment()).alias("is_large_txn")
    return source.select(*TRANSACTIONS.raw_columns, is_large, "load_time")


def staging_views(
    sources: Mapping[Dataset, DataFrame], rules: RiskRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the three staging views, keyed by name."""
    return {
        "stg_members": stg_members(sources[MEMBERS]),
        "stg_visits": stg_visits(sources[VISITS], rules),
        "stg_transactions": stg_transactions(sources[TRANSACTIONS], rules),
    }


def build_view_sql(
    dataset: Dataset, source_table: str, rules: RiskRules = DEFAULT_RULES
) -> str:
    """Build the SQL for a dataset's staging view, since a catalog can only persist views as SQL."""
    if dataset == MEMBERS:
        attributes = ", ".join(MEMBER_ATTRIBUTES)
        order_by = ", ".join(
            ["load_time DESC", *(f"{name} NULLS LAST" for name in MEMBER_ATTRIBUTES)]
        )
        return f"""
            SELECT member_id, {attributes}, load_time
            FROM (
                SELECT member_id, {attributes}, load_time,
                    row_number() OVER (PARTITION BY member_id ORDER BY {order_by}) AS position
                FROM {source_table}
                WHERE member_id IS NOT NULL
            )
            WHERE position = 1"""
    if dataset == VISITS:
        return f"""
            SELECT visit_id, member_id, string(visit_date) AS visit_date, diagnosis, billed_amt,
                paid_amt, provider, is_emergency, claim_status, billed_amt - paid_amt AS bill_gap,
                if(billed_amt >= {float(rules.high_cost_bill)}D, 1, 0) AS is_high_cost, load_time
            FROM {source_table}"""
    return f"""
        SELECT {", ".join(TRANSACTIONS.raw_columns)},
            if(amount >= {float(rules.large_payment)}D, 1, 0) AS is_large_txn, load_time
        FROM {source_table}"""
