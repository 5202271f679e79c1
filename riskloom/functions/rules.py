"""Business rules for risk scoring: configuration values and column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.basic import ColumnOrName, as_column, flag


@dataclass(frozen=True)
class RiskRules:
    """Risk thresholds, keywords and weights. Methods assume the standard column names."""

    # A bill or a payment at or above these amounts is flagged.
    high_cost_bill: float = 20000.0
    large_payment: float = 5000.0

    # Placeholder merchant names, in lowercase.
    suspicious_words: tuple[str, ...] = ("fraud", "suspect", "unknown")

    # Points added to the risk score for each flagged visit or payment.
    high_cost_points: int = 5
    emergency_points: int = 4
    large_payment_points: int = 3
    suspicious_merchant_points: int = 3
    international_points: int = 2

    # Risk levels: HIGH above either threshold, MEDIUM within the range (inclusive), else LOW.
    high_spending: float = 80000.0
    high_visits: int = 10
    medium_spending: tuple[float, float] = (10000.0, 50000.0)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "RiskRules":
        """Create rules by overriding the defaults with settings parsed from a JSON file."""
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown_keys))}")
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
        )

    def is_high_cost(self) -> Column:
        """Check whether ``billed_amt`` is at or above the high-cost threshold."""
        return F.col("billed_amt") >= self.high_cost_bill

    def is_large_payment(self) -> Column:
        """Check whether ``amount`` is at or above the large-payment threshold."""
        return F.col("amount") >= self.large_payment

    def is_suspicious_merchant(self) -> Column:
        """Check whether ``merchant`` equals a placeholder name. Used in the risk score."""
        return F.lower("merchant").isin(*self.suspicious_words)

    def has_suspicious_word(self) -> Column:
        """Check whether ``merchant`` contains a placeholder name (the broader cleaning rule)."""
        matches = (F.lower("merchant").contains(word) for word in self.suspicious_words)
        return reduce(or_, matches, F.lit(False))

    def weigh_visits(
        self, high_cost_count: ColumnOrName, emergency_count: ColumnOrName
    ) -> Column:
        """Compute risk points from high-cost and emergency visit counts."""
        return (
            as_column(high_cost_count) * self.high_cost_points
            + as_column(emergency_count) * self.emergency_points
        )

    def weigh_payments(
        self,
        large_count: ColumnOrName,
        suspicious_count: ColumnOrName,
        intl_count: ColumnOrName,
    ) -> Column:
        """Compute risk points from large, suspicious and international payment counts."""
        return (
            as_column(large_count) * self.large_payment_points
            + as_column(suspicious_count) * self.suspicious_merchant_points
            + as_column(intl_count) * self.international_points
        )

    def visit_points(self) -> Column:
        """Compute risk points for a single visit."""
        return self.weigh_visits(flag(self.is_high_cost()), flag(is_emergency()))

    def payment_points(self) -> Column:
        """Compute risk points for a single transaction."""
        return self.weigh_payments(
            flag(self.is_large_payment()),
            flag(self.is_suspicious_merchant()),
            flag(is_international()),
        )

    def level(self, total_spend: ColumnOrName, visit_count: ColumnOrName) -> Column:
        """Return HIGH, MEDIUM or LOW. Spend between the medium range and high threshold is LOW."""
        total_spend = as_column(total_spend)
        visit_count = as_column(visit_count)
        return (
            F.when(
                (total_spend > self.high_spending) | (visit_count > self.high_visits),
                "HIGH",
            )
            .when(total_spend.between(*self.medium_spending), "MEDIUM")
            .otherwise("LOW")
        )


DEFAULT_RULES = RiskRules()


def is_emergency() -> Column:
    """Check whether a visit is flagged as an emergency."""
    return F.col("is_emergency") == 1


def is_international() -> Column:
    """Check whether a transaction is flagged as international."""
    return F.col("is_international") == 1


def has_status(status: str) -> Column:
    """Check whether the trimmed, lowercased ``member_status`` equals a lowercase ``status``."""
    return F.lower(F.trim("member_status")) == status
