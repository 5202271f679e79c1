"""Explicit schemas for all inputs. Schema inference is never used."""

from dataclasses import dataclass

MONTH_COLUMNS = ("year", "month")

MEMBER_ATTRIBUTES = (
    "name",
    "age",
    "gender",
    "city",
    "join_date",
    "member_status",
    "income_bracket",
)


@dataclass(frozen=True)
class Dataset:
    """The key, raw schema and partitioning of one of the three source datasets."""

    name: str
    key: str
    raw_schema: str
    partition_by: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        """The dataset's folder name in the raw and cleaned zones."""
        return self.name.capitalize()

    @property
    def table(self) -> str:
        """The dataset's source table name in the warehouse."""
        return self.name.upper()

    @property
    def raw_columns(self) -> list[str]:
        """The raw column names, in file order."""
        return [field.split()[0] for field in self.raw_schema.split(",")]


# Schemas of the delivered CSV files.
MEMBERS = Dataset(
    name="members",
    key="member_id",
    raw_schema="member_id string, name string, age int, gender string, city string, "
    "join_date string, member_status string, income_bracket string",
)
VISITS = Dataset(
    name="visits",
    key="visit_id",
    raw_schema="visit_id string, member_id string, date string, diagnosis string, "
    "billed_amt string, paid_amt string, provider string, is_emergency string, "
    "claim_status string",
    partition_by=MONTH_COLUMNS,
)
TRANSACTIONS = Dataset(
    name="transactions",
    key="txn_id",
    raw_schema="txn_id string, member_id string, txn_date string, category string, "
    "amount string, payment_method string, merchant string, is_international string",
    partition_by=MONTH_COLUMNS,
)
DATASETS = (MEMBERS, VISITS, TRANSACTIONS)

# Schemas of the Parquet tables in a data folder.
TABLE_SCHEMAS = {
    "raw_members": MEMBERS.raw_schema,
    "raw_visits": VISITS.raw_schema,
    "raw_transactions": TRANSACTIONS.raw_schema,
    "raw_lines": "file_path string, line_no bigint, line_text string",
    "member_loads": "member_id bigint, name string, age int, gender string, city string, "
    "join_date date, member_status string, income_bracket string, load_time timestamp_ntz",
    "visit_loads": "visit_id bigint, member_id bigint, visit_date date, diagnosis string, "
    "billed_amt double, paid_amt double, provider string, is_emergency int, "
    "claim_status string, load_time timestamp_ntz",
    "txn_loads": "txn_id bigint, member_id bigint, txn_date date, category string, "
    "amount double, payment_method string, merchant string, is_international int, "
    "load_time timestamp_ntz",
    "fraud_reviews": "txn_id bigint, reviewed_at timestamp_ntz, is_fraud int",
    "refund_loads": "refund_id bigint, original_txn_id bigint, member_id bigint, "
    "refund_date date, amount double, merchant string, load_time timestamp_ntz",
}
