"""PySpark risk analytics for health plan members, visits and payments."""

from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.sources.data_folder import DataFolder

__all__ = ["DEFAULT_RULES", "DataFolder", "RiskRules"]
