"""Generate a small data folder of the edge cases that the tables' data contracts allow.

All names and malformed values are synthetic. Values are drawn from short lists so that ties,
duplicates and exact thresholds are common, and one hot key holds a third of each table's rows.
"""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from riskloom.sources.schemas import DATASETS, Dataset
from tests.tables import write_data_folder

SIMILAR_NAMES = ["Ann Lee", "ann  lee", "Anne Lee", "Ann Lea", "Zoë Ray", "Zoe Ray"]
NAMES = [*SIMILAR_NAMES, "李 明", "李 朋", " ", None]
CITIES = ["Alden", "alden", "Émeril", "", None]
DIAGNOSES = [
    "Flu",
    "flu",
    "Asthma",
    "Migraine",
    "Ödem",
    "Strain, Acute",
    "𝔘lcer",
    "",
    None,
]
PROVIDERS = ["North Clinic", "North Clinic ", "Apex", "Öst", None]
MERCHANTS = [
    "Shop",
    " shop\t",
    "Big\xa0 Mart",
    "Unknown",
    "Unknown Kiosk",
    "FRAUD",
    " ",
    None,
]
CATEGORIES = ["Food", "food", "Rent", "Travel", None]
STATUSES = ["Active", "Active", " ACTIVE ", "Inactive", "inactive ", "Paused"]
EDGE_AMOUNTS = [
    None,
    0.0,
    -25.5,
    100.0,
    2500.0,
    4999.99,
    5000.0,
    19999.99,
    20000.0,
    80000.0,
]

RAW_ID_VALUES = [
    " 7 ",
    "7.0",
    "007",
    "+7",
    "-7",
    "ID-7",
    "4.0E+09",
    "9" * 20,
    "",
    " ",
    None,
]
RAW_DATE_VALUES = [
    "2025-3-4",
    "2025-02-30",
    "04/03/2025",
    " 2025-03-04",
    "2025-03-04 10:00",
    "",
    None,
]
RAW_AMOUNT_VALUES = [
    " 12.50 ",
    "1.250E+03",
    "1,250.00",
    "$12",
    "NaN",
    "1e999",
    ".5",
    "5000",
    "",
    None,
]
RAW_FLAG_VALUES = ["1", "0", "0", "true", "True", "TRUE", "Y", "", None]
RAW_GENDER_VALUES = ["m", "F", "Female", "OTHER", " M", "x", "", None]

# Load times before, exactly at and after the run cutoffs, plus two loads on the same day.
LOAD_TIMES = sorted(
    [datetime(2024, 1, 3, 6) + timedelta(days=23 * step) for step in range(32)]
    + [
        datetime(2025, 1, 1),
        datetime(2025, 7, 1),
        datetime(2025, 12, 1),
        datetime(2024, 1, 3, 23),
    ]
)


def write_edge_case_tables(folder: Path) -> None:
    """Write the edge-case tables, using a fixed seed for reproducibility."""
    rng = Random(7)
    tables = {
        "member_loads": _generate_member_loads(rng),
        "visit_loads": _with_duplicates(
            rng, [_generate_visit(rng) for _ in range(900)]
        ),
        "txn_loads": _with_duplicates(
            rng, [_generate_payment(rng) for _ in range(1500)]
        ),
    }
    tables["fraud_reviews"] = _generate_reviews(rng, tables["txn_loads"])
    for dataset in DATASETS:
        tables[f"raw_{dataset.name}"] = _with_duplicates(rng, _cells(rng, dataset, 200))
    tables["raw_lines"] = [
        line for dataset in DATASETS for line in _generate_csv_lines(rng, dataset)
    ]
    rebilled_visits = rng.choices(tables["visit_loads"][:40], k=30)
    tables["visit_loads"] += [
        (5000 + n, *row[1:]) for n, row in enumerate(rebilled_visits)
    ]
    tables["refund_loads"] = _generate_refunds(rng, tables["txn_loads"])
    write_data_folder(folder, tables)


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _skewed_id(rng: Random, max_id: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)


def _random_amount(rng: Random) -> float | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_AMOUNTS)
    return round(rng.lognormvariate(6.5, 1.3), 2)


def _random_event_times(rng: Random) -> tuple[date, datetime]:
    load_time = rng.choice(LOAD_TIMES)
    if rng.random() < 0.01:
        return rng.choice([date(1970, 1, 1), date(2052, 2, 29)]), load_time
    return (
        load_time.date() - timedelta(days=rng.choice([-2, 0, 1, 1, 1, 7, 14, 30, 95])),
        load_time,
    )


def _generate_member_loads(rng: Random) -> list[tuple]:
    rows = []
    for member_id in [None, *range(1, 50)]:
        attributes = None
        for load_time in sorted(rng.sample(LOAD_TIMES, 30 if member_id == 1 else 3)):
            if attributes is None or rng.random() < 0.6:
                attributes = (
                    rng.choice(NAMES),
                    rng.choice([-1, 39, 40, 64, 65, 999, None]),
                    rng.choice("MFU"),
                    rng.choice(CITIES),
                    rng.choice(
                        [date(2020, 5, 1), date(2024, 6, 30), date(2025, 3, 1), None]
                    ),
                    rng.choice(STATUSES),
                    rng.choice(["Low", "High", "Unknown"]),
                )
            rows.append((member_id, *attributes, load_time))
    return rows


def _generate_visit(rng: Random) -> tuple:
    visit_date, load_time = _random_event_times(rng)
    return (
        None if rng.random() < 0.03 else _skewed_id(rng, 1200),
        _skewed_id(rng, 55),
        visit_date,
        rng.choice(DIAGNOSES),
        _random_amount(rng),
        _random_amount(rng),
        rng.choice(PROVIDERS),
        rng.choice([0, 0, 1]),
        rng.choice(["Paid", "Paid", "Pending", "Denied", "paid", None]),
        load_time,
    )


def _generate_payment(rng: Random) -> tuple:
    txn_date, load_time = _random_event_times(rng)
    return (
        None if rng.random() < 0.03 else _skewed_id(rng, 2500),
        _skewed_id(rng, 55),
        txn_date,
        rng.choice(CATEGORIES),
        _random_amount(rng),
        rng.choice(["Card", "Cash", None]),
        rng.choice(MERCHANTS),
        rng.choice([0, 1]),
        load_time,
    )


def _generate_reviews(rng: Random, payments: list[tuple]) -> list[tuple]:
    """Generate reviews before and at a payment's load time, and around the 720-hour limit."""
    delays = [timedelta(hours=hours) for hours in (-1, 0, 50, 720, 721, 2000)]
    reviews = [
        (txn_id or 9999, load_time + rng.choice(delays), rng.choice([1, 1, 0, 0, None]))
        for txn_id, *_, load_time in rng.sample(payments, 300)
    ]
    return _with_duplicates(rng, reviews)


def _generate_refunds(rng: Random, payments: list[tuple]) -> list[tuple]:
    """Generate full, partial and excess refunds, some early or with a wrong member or txn id."""
    refunds = [
        (
            rng.randrange(400),
            rng.choice([txn_id] * 5 + [9999]),
            rng.choice([member_id] * 5 + [2]),
            txn_date + timedelta(days=rng.choice([-1, 0, 0, 3])),
            amount and round(amount * rng.choice([0.5, 1, 1, 2]), 2),
            rng.choice(MERCHANTS),
            load_time,
        )
        for txn_id, member_id, txn_date, _, amount, *_, load_time in rng.choices(
            payments, k=300
        )
    ]
    return _with_duplicates(rng, refunds)


def _cells(rng: Random, dataset: Dataset, num_rows: int) -> list[tuple]:
    def generate_value(column: str) -> str | int | None:
        is_dirty = rng.random() < 0.2
        if column.endswith("_id"):
            max_id = 70 if column == "member_id" else 300
            return (
                rng.choice(RAW_ID_VALUES) if is_dirty else str(_skewed_id(rng, max_id))
            )
        if column.endswith("date"):
            day = date(2025, 11, 15) + timedelta(days=rng.randrange(60))
            return rng.choice(RAW_DATE_VALUES) if is_dirty else day.isoformat()
        if column.endswith(("_amt", "amount")):
            return (
                rng.choice(RAW_AMOUNT_VALUES) if is_dirty else str(_random_amount(rng))
            )
        if column.startswith("is_"):
            return rng.choice(RAW_FLAG_VALUES)
        choices = {
            "age": [30, 71, -1, None],
            "gender": RAW_GENDER_VALUES,
            "merchant": MERCHANTS,
        }
        return rng.choice(choices.get(column, NAMES + CITIES))

    return [tuple(map(generate_value, dataset.raw_columns)) for _ in range(num_rows)]


def _generate_csv_lines(rng: Random, dataset: Dataset) -> list[tuple]:
    def format_row(row: tuple) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        width = rng.choice([len(row)] * 8 + [3, len(row) + 2])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            (*row, "x", "")[:width]
        )
        return buffer.getvalue()

    def generate_body(num_rows: int) -> list[str]:
        return [format_row(row) for row in _cells(rng, dataset, num_rows)]

    header = ",".join(dataset.raw_columns)
    files = {
        "plain.csv": [header, *generate_body(80), "", "  ", header, *generate_body(20)],
        "50% of a+b.csv": [
            "",
            "\N{ZERO WIDTH NO-BREAK SPACE}" + header.upper(),
            *generate_body(30),
        ],
        "reordered.csv": [",".join(reversed(dataset.raw_columns)), *generate_body(10)],
        "headless.csv": generate_body(10),
        "_hidden at 06:00.csv": [header, "\t", "1,1,2025-12-01"],
        "header_only.csv": [header],
        "blank.csv": [""],
        "unfinished.csv.tmp": [header, *generate_body(5)],
        "archive/old.csv": [header, *generate_body(5)],
    }
    return [
        (f"raw/{dataset.folder}/{name}", line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
