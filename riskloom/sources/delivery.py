"""Parse a delivery's raw strings into typed rows without dropping rows or raising on bad values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import (
    parse_amount,
    parse_date,
    parse_flag,
    parse_gender,
    parse_id,
    parse_text,
    parse_title,
)
from riskloom.sources.schemas import Dataset

# Returns a dataset's raw DataFrame. It is called lazily, so errors may surface only at that point.
Delivery = Callable[[Dataset], DataFrame]

# Defaults for a missing member status or income bracket.
DEFAULT_STATUS = "Active"
DEFAULT_INCOME_BRACKET = "Unknown"


def parse_members(raw_df: DataFrame) -> DataFrame:
    """Parse and standardize raw member rows."""
    return raw_df.select(
        parse_id("member_id").alias("member_id"),
        F.trim(parse_text("name")).alias("name"),
        "age",
        parse_gender("gender").alias("gender"),
        parse_title("city").alias("city"),
        parse_date("join_date").alias("join_date"),
        F.coalesce(parse_text("member_status"), F.lit(DEFAULT_STATUS)).alias(
            "member_status"
        ),
        F.coalesce(parse_text("income_bracket"), F.lit(DEFAULT_INCOME_BRACKET)).alias(
            "income_bracket"
        ),
    )


def parse_visits(raw_df: DataFrame) -> DataFrame:
    """Parse and standardize raw visit rows, also retaining ``date`` as a string."""
    return raw_df.select(
        parse_id("member_id").alias("member_id"),
        parse_id("visit_id").alias("visit_id"),
        parse_text("date").alias("date"),
        parse_title("diagnosis").alias("diagnosis"),
        parse_amount("billed_amt").alias("billed_amt"),
        parse_amount("paid_amt").alias("paid_amt"),
        parse_title("provider").alias("provider"),
        parse_flag("is_emergency").alias("is_emergency"),
        parse_title("claim_status").alias("claim_status"),
        parse_date("date").alias("visit_date"),
    )


def parse_transactions(raw_df: DataFrame) -> DataFrame:
    """Parse and standardize raw transaction rows."""
    return raw_df.select(
        parse_id("txn_id").alias("txn_id"),
        parse_id("member_id").alias("member_id"),
        parse_date("txn_date").alias("txn_date"),
        parse_title("category").alias("category"),
        parse_amount("amount").alias("amount"),
        parse_title("payment_method").alias("payment_method"),
        parse_title("merchant").alias("merchant"),
        parse_flag("is_international").alias("is_international"),
    )


def is_valid_event(date_col: str) -> Column:
    """Check that a parsed event has the non-null member id and date required downstream."""
    return F.col("member_id").isNotNull() & F.col(date_col).isNotNull()
