"""Parse raw strings into typed values. Malformed input returns null instead of raising.

Each parser validates the format before casting. Spark's casts are too permissive for source data
(``2025-3-4``, ``NaN``, ``1d``), and each failed cast incurs the cost of a JVM exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.basic import ColumnOrName, as_column, flag

ID_PATTERN = r"\A\s*+[+-]?\d++(\.\d*+)?\s*+\z"
AMOUNT_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
# yyyy-MM-dd, excluding the invalid year 0000.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

# Raw flag values that are parsed as true.
TRUE_VALUES = ("1", "true", "True")

# Mapping from gender names to codes, and the default code for missing values.
GENDER_CODES = {"Male": "M", "Female": "F", "Other": "O"}
UNKNOWN_GENDER = "U"


def parse_text(cell: ColumnOrName) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    text = as_column(cell)
    return F.when(text != "", text)


def parse_title(cell: ColumnOrName) -> Column:
    """Convert text to title case, treating only spaces as word separators."""
    return F.initcap(parse_text(cell))


def parse_id(cell: ColumnOrName) -> Column:
    """Parse a 64-bit ID, dropping surrounding whitespace and any fractional part (``12.0``)."""
    text = as_column(cell)
    return F.when(
        text.rlike(ID_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_amount(cell: ColumnOrName) -> Column:
    """Parse a finite double, allowing a sign, an exponent and surrounding whitespace."""
    text = as_column(cell)
    amount = text.try_cast("double")
    return F.when(text.rlike(AMOUNT_PATTERN) & (F.abs(amount) < float("inf")), amount)


def parse_date(cell: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    text = as_column(cell)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_flag(cell: ColumnOrName) -> Column:
    """Return 1 if the value is in ``TRUE_VALUES``, otherwise 0."""
    return flag(as_column(cell).isin(*TRUE_VALUES))


def parse_gender(cell: ColumnOrName) -> Column:
    """Map a gender to its one-letter code, keeping unrecognized values in title case."""
    normalized = parse_title(cell)
    code_map = F.create_map(
        *[F.lit(text) for pair in GENDER_CODES.items() for text in pair]
    )
    return F.coalesce(
        F.try_element_at(code_map, normalized), normalized, F.lit(UNKNOWN_GENDER)
    )
