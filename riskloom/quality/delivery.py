"""Raw delivery checks: file layouts, data lost during cleaning, and row reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.money import to_cents
from riskloom.functions.parsing import (
    TRUE_VALUES,
    parse_amount,
    parse_date,
    parse_id,
    parse_text,
)
from riskloom.operators.columns import union_with_label
from riskloom.operators.dedupe import first_per_key
from riskloom.operators.joins import lookup_join
from riskloom.sources.delivery import (
    Delivery,
    is_valid_event,
    parse_members,
    parse_transactions,
    parse_visits,
)
from riskloom.sources.raw_zone import is_blank_line
from riskloom.sources.schemas import (
    DATASETS,
    MEMBER_ATTRIBUTES,
    MEMBERS,
    TRANSACTIONS,
    VISITS,
)
from riskloom.storage.folders import overwrite_folder
from riskloom.storage.scratch import materialize

RAW_DATE_COLUMNS = {VISITS: "date", TRANSACTIONS: "txn_date"}
QUOTED_TEXT_PATTERN = '"[^"]*+"'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Flag values recognized as explicitly false.
FALSE_VALUES = ("0", "false", "False", "FALSE")


def check_file_layouts(lines: DataFrame) -> DataFrame:
    """Validate each file's header and per-line field counts against its expected schema.

    Files are read by position, so a ``reordered`` or ``mismatch`` file would silently load values
    into the wrong columns. Files that the cleaning job doesn't read are ``ignored``.
    """

    def lookup_by_path(values_by_dataset: dict) -> Column:
        path = F.col("file_path")
        return F.coalesce(
            *[
                F.when(
                    path.rlike(rf"\Araw/{dataset.folder}/[^/]*\.csv\z"), F.lit(value)
                )
                for dataset, value in values_by_dataset.items()
            ]
        )

    unquoted = F.regexp_replace("line_text", QUOTED_TEXT_PATTERN, "")
    comma_count = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit(","))
    )
    line_counts = (
        lines.groupBy(
            "file_path", F.when(~is_blank_line(), comma_count + 1).alias("cells")
        )
        .agg(
            F.count("*").alias("lines"),
            F.min(F.struct("line_no", "line_text")).alias("first"),
        )
        .withColumn("dataset", lookup_by_path({d: d.name for d in DATASETS}))
        .withColumn("expected", lookup_by_path({d: d.raw_columns for d in DATASETS}))
    )

    field_count = F.col("cells")
    expected_count = F.size("expected")
    header = F.min(F.when(field_count.isNotNull(), F.struct("first.*", "cells")))

    def count_data_lines(predicate) -> Column:
        match_count = F.sum(F.when(predicate(field_count), F.col("lines")).otherwise(0))
        lines_after_header = match_count - F.when(
            predicate(header["cells"]), 1
        ).otherwise(0)
        return F.when(F.col("dataset").isNotNull(), lines_after_header)

    file_stats = line_counts.groupBy("file_path", "dataset", "expected").agg(
        header["line_text"].alias("header"),
        count_data_lines(lambda num_fields: num_fields > 0).alias("data_lines"),
        count_data_lines(lambda num_fields: num_fields < expected_count).alias(
            "short_lines"
        ),
        count_data_lines(lambda num_fields: num_fields > expected_count).alias(
            "long_lines"
        ),
    )
    header_names = _parse_header_names(F.col("header"))
    status = (
        F.when(F.col("dataset").isNull(), "ignored")
        .when(header_names == F.col("expected"), "ok")
        .when(F.sort_array(header_names) == F.sort_array("expected"), "reordered")
        .otherwise("mismatch")
    )
    return file_stats.select(
        "file_path",
        "dataset",
        status.alias("status"),
        "data_lines",
        "short_lines",
        "long_lines",
    )


def _parse_header_names(header: Column) -> Column:
    """Split a header into lowercase column names, stripping surrounding spaces and quotes.

    A quoted comma leaves unbalanced quotes in two fields, which correctly match no expected name.
    """
    fields = F.split(F.lower(F.regexp_replace(header, f"^{BYTE_ORDER_MARK}", "")), ",")
    return F.transform(
        fields, lambda field: F.trim(F.regexp_replace(F.trim(field), '^"(.*)"$', "$1"))
    )


def find_rejected_rows(raw_df: DataFrame, date_col: str) -> DataFrame:
    """Return the full raw events dropped by cleaning, with ``member_problem`` and ``date_problem``."""

    def rejection_reason(col_name: str, parsed: Column) -> Column:
        return F.when(parse_text(col_name).isNull(), "missing").when(
            parsed.isNull(), "malformed"
        )

    return raw_df.select(
        "*",
        rejection_reason("member_id", parse_id("member_id")).alias("member_problem"),
        rejection_reason(date_col, parse_date(date_col)).alias("date_problem"),
    ).filter(F.coalesce("member_problem", "date_problem").isNotNull())


def quarantine(delivery: Delivery, root: str) -> DataFrame:
    """Write rejected events to ``<root>/quarantine/<Dataset>`` for repair and return a report."""
    reports = {}
    for dataset, date_col in RAW_DATE_COLUMNS.items():
        rejected = find_rejected_rows(delivery(dataset), date_col)
        folder = f"{root}/quarantine/{dataset.folder}"
        overwrite_folder(rejected, folder)
        quarantined = rejected.sparkSession.read.schema(rejected.schema).parquet(folder)
        reports[dataset.name] = quarantined.select(
            F.col(dataset.key).alias("raw_id"),
            F.col("member_id").alias("raw_member_id"),
            F.col(date_col).alias("raw_date"),
            "member_problem",
            "date_problem",
        )
    return union_with_label(reports, "dataset")


def count_unparsed_values(raw_df: DataFrame) -> DataFrame:
    """Count the non-empty values that cleaning silently coerces to null, or to 0 for flags.

    Values are grouped by ``shape``, their text with each sequence of digits replaced by 9, so that
    the data provider can be told which format to fix.
    """

    def is_parseable(name: str) -> Column | None:
        if name.startswith("is_"):
            return F.col(name).isin(*TRUE_VALUES, *FALSE_VALUES)
        parsers = {
            "_id": parse_id,
            "date": parse_date,
            ("_amt", "amount"): parse_amount,
        }
        parsed = [
            parse(name) for suffix, parse in parsers.items() if name.endswith(suffix)
        ]
        return parsed[0].isNotNull() if parsed else None

    checks = {
        name: check
        for name in raw_df.columns
        if (check := is_parseable(name)) is not None
    }
    return (
        raw_df.select(
            *[F.when(~check, F.col(name)).alias(name) for name, check in checks.items()]
        )
        .unpivot([], None, "column_name", "cell")
        .filter(F.col("cell") != "")
        .groupBy("column_name", "cell")
        .count()
        .groupBy("column_name", F.regexp_replace("cell", r"\d+", "9").alias("shape"))
        .agg(F.sum("count").alias("row_count"), F.min("cell").alias("example"))
    )


def find_member_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the conflicting attribute values discarded when members are deduplicated by id."""
    members = parse_members(raw_df).filter(F.col("member_id").isNotNull())
    duplicate_ids = (
        members.groupBy("member_id")
        .count()
        .filter(F.col("count") > 1)
        .select("member_id")
    )
    duplicates = materialize(
        lookup_join(members, materialize(duplicate_ids), ["member_id"], "left_semi")
    )
    deduplicated = first_per_key(duplicates, ["member_id"])
    retained_values = deduplicated.select(
        "member_id", F.struct(*MEMBER_ATTRIBUTES).alias("kept")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("kept")[name].cast("string").alias("kept_value"),
            F.col(name).cast("string").alias("dropped_value"),
        )
        for name in MEMBER_ATTRIBUTES
    ]
    return (
        lookup_join(duplicates, retained_values, ["member_id"])
        .select("member_id", F.inline(F.array(*comparisons)))
        .filter(~F.col("kept_value").eqNullSafe(F.col("dropped_value")))
        .groupBy("member_id", "attribute", "kept_value", "dropped_value")
        .agg(F.count("*").alias("row_count"))
    )


def reconcile(delivery: Delivery) -> DataFrame:
    """Reconcile raw row counts and amounts by outcome: rejected, duplicate, orphan or scored.

    The scored totals match those of a risk fact table fully rebuilt from this delivery.
    """
    member_id = F.col("member_id")
    member_row_count = F.col("rows")
    members = (
        parse_members(delivery(MEMBERS))
        .groupBy("member_id")
        .agg(F.count("*").alias("rows"))
    )
    member_outcomes = members.agg(
        F.sum(F.when(member_id.isNull(), member_row_count)).alias("rejected"),
        F.count("member_id").alias("scored"),
        F.sum(F.when(member_id.isNotNull(), member_row_count - 1)).alias("duplicate"),
    ).unpivot([], None, "fate", "row_count")

    def summarize_event_outcomes(
        events: DataFrame, date_col: str, amount_col: str
    ) -> DataFrame:
        per_member = events.groupBy(
            F.when(is_valid_event(date_col), member_id).alias("member_id")
        ).agg(F.count("*").alias("events"), F.sum(to_cents(amount_col)).alias("cents"))
        outcome = F.when(member_id.isNull(), "rejected").when(
            member_row_count.isNull(), "orphan"
        )
        return (
            per_member.join(members, "member_id", "left")
            .groupBy(outcome.otherwise("scored").alias("fate"))
            .agg(
                F.sum("events").alias("row_count"),
                zero_if_null(F.sum("cents") / 100).alias("total_amount"),
            )
        )

    visits = parse_visits(delivery(VISITS))
    transactions = parse_transactions(delivery(TRANSACTIONS))
    return union_with_label(
        {
            MEMBERS.name: member_outcomes.filter(F.col("row_count") > 0),
            VISITS.name: summarize_event_outcomes(visits, "visit_date", "billed_amt"),
            TRANSACTIONS.name: summarize_event_outcomes(
                transactions, "txn_date", "amount"
            ),
        },
        "dataset",
    )
