"""Unit tests for parsing, risk rules, money and date functions. All malformed input is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import DEFAULT_RULES, RiskRules
from riskloom.functions import dates, money, parsing
from riskloom.functions.basic import flag
from riskloom.session import session_settings
from tests.tables import create_df, collect_rows


def evaluate_expression(spark, schema: str, values, expression: Column) -> dict:
    """Evaluate an expression over a single input column and map each input value to its result."""
    df = create_df(spark, schema, [(value,) for value in values])
    return dict(df.select("*", expression).collect())


def null_cases(*invalid_values: str) -> dict:
    return dict.fromkeys([*invalid_values, "", " ", None])


PARSER_CASES = {
    parsing.parse_id: {
        **dict.fromkeys(
            ["12", " 12 ", "\t12\n", "12.0", "12.9", "12.", "0012", "+12"], 12
        ),
        "-9223372036854775808": -(2**63),
        "9223372036854775807": 2**63 - 1,
        **null_cases(
            "9223372036854775808", "ID-12", "4.0E+09", "1 2", ".5", "12L", "١٢"
        ),
    },
    parsing.parse_amount: {
        **dict.fromkeys([" 12.50 ", "+12.5", "1.25e1", "125E-1"], 12.5),
        "-.5": -0.5,
        **null_cases(
            "1,250.00", "12,50", "$12", "NaN", "Infinity", "1e999", "1d", "0x10"
        ),
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **null_cases(
            "2025-02-29", "2025-3-4", "04/03/2025", "2025-03-04 10:00", "2025-03-04\n"
        ),
    },
    parsing.parse_flag: {
        **dict.fromkeys(["1", "true", "True"], 1),
        **dict.fromkeys(["TRUE", "Y", "1.0", " 1", "0", "", None], 0),
    },
    parsing.parse_gender: {
        **dict.fromkeys(["m", "male", "M"], "M"),
        **dict.fromkeys(["", None], "U"),
        "FEMALE": "F",
        "other": "O",
        "x": "X",
        " M": " M",
    },
    parsing.parse_title: {
        "NorthStar clinic": "Northstar Clinic",
        "FOLLOW-UP": "Follow-up",
        " éclair\tshop ": " Éclair\tshop ",
        "": None,
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_is_independent_of_ansi_mode(spark, parse, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(
                spark, "cell string", PARSER_CASES[parse], parse("cell")
            )
            == PARSER_CASES[parse]
        )


def test_amount_thresholds_are_inclusive(spark):
    bills = {19999.99: 0, 20000.0: 1, None: 0}
    payments = {4999.99: 0, 5000.0: 1, -5000.0: 0, None: 0}
    is_high_cost = flag(DEFAULT_RULES.is_high_cost())
    is_large = flag(DEFAULT_RULES.is_large_payment())
    assert evaluate_expression(spark, "billed_amt double", bills, is_high_cost) == bills
    assert evaluate_expression(spark, "amount double", payments, is_large) == payments


def test_exact_merchant_match_is_stricter_than_substring_match(spark):
    expected = {
        "Unknown": [1, 1],
        "SUSPECT": [1, 1],
        "Unknown Kiosk": [0, 1],
        "Defrauders": [0, 1],
        "Fraud ": [0, 1],
        "Bakery": [0, 0],
        None: [0, 0],
    }
    exact_match = DEFAULT_RULES.is_suspicious_merchant()
    substring_match = DEFAULT_RULES.has_suspicious_word()
    flags = F.array(flag(exact_match), flag(substring_match))
    assert evaluate_expression(spark, "merchant string", expected, flags) == expected


def test_risk_levels_at_boundary_values(spark):
    expected = {
        None: "LOW",
        9999.99: "LOW",
        10000.0: "MEDIUM",
        50000.0: "MEDIUM",
        50000.01: "LOW",
        80000.0: "LOW",
        80000.01: "HIGH",
    }

    def evaluate_levels(visit_count: int) -> dict:
        level = DEFAULT_RULES.level("spent", F.lit(visit_count))
        return evaluate_expression(spark, "spent double", expected, level)

    assert evaluate_levels(visit_count=10) == expected
    assert set(evaluate_levels(visit_count=11).values()) == {"HIGH"}


def test_rules_load_from_settings_and_reject_unknown_keys():
    rules = RiskRules.from_settings(
        {"large_payment": 100, "suspicious_words": ["shell"]}
    )
    assert rules == RiskRules(large_payment=100, suspicious_words=("shell",))
    with pytest.raises(ValueError, match="large_paymnet"):
        RiskRules.from_settings({"large_paymnet": 100})


def test_money_sum_avoids_floating_point_error(spark):
    amounts_df = spark.range(100_000, numPartitions=1).select(
        F.lit(0.1).alias("amount")
    )
    float_sum, exact_sum = amounts_df.agg(
        F.sum("amount"), money.money_sum("amount")
    ).first()
    assert float_sum != 10000.0
    assert exact_sum == 10000.0


def test_money_sum_does_not_overflow_on_extreme_amount(spark):
    total = (
        create_df(spark, "amount double", [(1e303,)])
        .agg(money.money_sum("amount"))
        .first()[0]
    )
    assert total == pytest.approx(1e303)


def test_rounded_sums_handle_nulls_and_half_cents(spark):
    amounts_df = create_df(
        spark, "key int, amount double", [(1, None), (2, 1.005), (3, -1.005)]
    )
    sums_df = amounts_df.groupBy("key").agg(
        money.rounded_sum("amount"), money.rounded_sum_or_zero("amount")
    )
    assert collect_rows(sums_df) == [(1, None, 0.0), (2, 1.01, 1.01), (3, -1.01, -1.01)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_functions_are_independent_of_session_time_zone(spark, zone):
    dst_gap_timestamp = dates.timestamp_literal(datetime(2025, 3, 9, 2, 30))
    day = dates.day_of(dst_gap_timestamp)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        row = (
            spark.range(1).select(day, dates.week_start(day), dst_gap_timestamp).first()
        )
    assert tuple(row) == (
        date(2025, 3, 9),
        date(2025, 3, 3),
        datetime(2025, 3, 9, 2, 30),
    )


def test_months_spanned_is_inclusive_across_year_boundary():
    months = dates.months_spanned(datetime(2024, 11, 30, 23), datetime(2025, 1, 1))
    assert months == {(2024, 11), (2024, 12), (2025, 1)}
