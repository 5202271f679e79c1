"""Inventory of the warehouse tables and views registered in the catalog."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.money import money_sum
from riskloom.operators.columns import create_literal_df, lower_case_columns
from riskloom.plans.build import MODELS
from riskloom.session import run_in_parallel
from riskloom.sources.schemas import DATASETS
from riskloom.storage.warehouse import STAGING, Warehouse

# Candidate columns for the control total; the first one present in a relation is summed.
CONTROL_COLUMNS = ("risk_score", "total_visits", "billed_amt", "amount", "age")


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the relation type, current row count and control total of each source and model.

    Reads through a new Spark session to exclude session-scoped objects such as temporary views.
    """
    session = warehouse.spark.newSession()

    def describe_relation(layer: str, name: str) -> tuple:
        full_name = warehouse.catalog_name(layer, name)
        df = lower_case_columns(session.table(full_name))
        control_col = next(column for column in CONTROL_COLUMNS if column in df.columns)
        kind = (
            "view"
            if session.catalog.getTable(full_name).tableType == "VIEW"
            else "table"
        )
        totals = df.agg(F.count("*"), zero_if_null(money_sum(control_col))).first()
        return f"{layer}.{name}".lower(), kind, *totals

    relations = [(STAGING, d.name) for d in DATASETS] + [
        (m.layer, m.name) for m in MODELS
    ]
    rows = run_in_parallel(
        session, *[partial(describe_relation, *relation) for relation in relations]
    )
    schema = "relation string, kind string, row_count bigint, total double"
    return create_literal_df(warehouse.spark, rows, schema)
