"""Streaming jobs over a data folder whose table directories continuously receive new files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.sources.data_folder import DataFolder
from riskloom.sources.schemas import MONTH_COLUMNS
from riskloom.storage.table import StoredTable
from riskloom.storage.warehouse import LIVE, Warehouse
from riskloom.streaming import alerts, confirmations, ingest, totals

LIVE_TABLES = (
    "dim_members",
    "payment_versions",
    "visit_costs",
    "weekly_spend",
    "risk_scores",
    "risk_alerts",
    "confirmed_fraud",
)


@dataclass(frozen=True)
class LiveTables:
    """The tables in a warehouse's live layer and the streaming jobs that update them."""

    data: DataFolder
    warehouse: Warehouse
    rules: RiskRules = DEFAULT_RULES

    def table(self, name: str) -> StoredTable:
        """Return the stored table for a name in ``LIVE_TABLES``."""
        return self.warehouse.table(
            LIVE, name, MONTH_COLUMNS if name == "payment_versions" else ()
        )

    def jobs(self, name: str) -> list[DataStreamWriter]:
        """Build the jobs that write a table. On restart, they resume from their checkpoints."""
        table = self.table(name)
        match name:
            case "dim_members":
                return [ingest.upsert_members(self.data.stream("member_loads"), table)]
            case "payment_versions":
                return [ingest.deduplicate_payments(self._payments, table)]
            case "visit_costs":
                return [
                    totals.visit_costs(
                        self._visits, self.data.members, table, self.rules
                    )
                ]
            case "weekly_spend":
                late_folder = f"{table.path}_late_rows"
                return [
                    *totals.weekly_spend(self._payments, table, late_folder, self.rules)
                ]
            case "risk_scores":
                return [
                    totals.risk_scores(self._visits, self._payments, table, self.rules)
                ]
            case "risk_alerts":
                # A batch size limit would let one stream get ahead of the other in load time.
                unthrottled = [
                    self.data.stream(source, None)
                    for source in ("visit_loads", "txn_loads")
                ]
                return [alerts.risk_alerts(*unthrottled, table, self.rules)]
            case "confirmed_fraud":
                reviews = self.data.stream("fraud_reviews")
                return [confirmations.confirmed_fraud(self._payments, reviews, table)]
        raise ValueError(f"unknown live table: {name}")

    @property
    def _visits(self) -> DataFrame:
        return self.data.stream("visit_loads")

    @property
    def _payments(self) -> DataFrame:
        return self.data.stream("txn_loads")
