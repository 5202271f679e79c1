"""Streaming alerts for members who become high risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.basic import zero_if_null
from riskloom.functions.money import from_cents, to_cents
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.dedupe import top_per_key
from riskloom.operators.merge import semi_join_on_key
from riskloom.storage.scratch import materialized
from riskloom.storage.table import StoredTable
from riskloom.streaming.sinks import update_table

# Columns required from each input stream.
VISIT_COLUMNS = ("member_id", "load_time", "visit_id")
PAYMENT_COLUMNS = ("member_id", "load_time", "amount")


def risk_alerts(
    visits: DataFrame,
    payments: DataFrame,
    alerts: StoredTable,
    rules: RiskRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Emit one alert per member, at the first load that takes them over a high-risk threshold.

    Loads must arrive complete and in time order; a micro-batch may contain any number of them.
    State is a table with one row per member, updated through aggregations so that no single task
    processes all of a member's rows. Each micro-batch upserts only the members that appear in it.
    """
    state_table = StoredTable(alerts.spark, f"{alerts.path}_state")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = (
            semi_join_on_key(state_table.read(), batch, "member_id")
            if state_table.exists()
            else None
        )
        with materialized(
            _update_alert_state(previous_state, batch, rules)
        ) as updated_state:
            new_alerts = updated_state.filter(F.col("alert").isNotNull())
            alerts.append(new_alerts.select("member_id", "alert.*"), batch_id)
            state_table.upsert(updated_state, ["member_id"], batch_id)

    visits = visits.select(*VISIT_COLUMNS)
    payments = payments.select(*PAYMENT_COLUMNS)
    return update_table(
        visits.unionByName(payments, allowMissingColumns=True),
        state_table,
        process_batch,
    )


def _update_alert_state(
    state: DataFrame | None, events: DataFrame, rules: RiskRules
) -> DataFrame:
    """Return each member's updated ``cents``, ``visit_ids``, ``alerted`` and any new ``alert``.

    Visit IDs are retained only up to the visit threshold, which bounds the state size per member.
    The previous state is unioned in as rows with a null load time, which sort before all loads.
    """
    spending = events.select(
        "member_id",
        "load_time",
        to_cents("amount").alias("cents"),
        F.lit(False).alias("alerted"),
    )
    visits = events.select(*VISIT_COLUMNS)
    if state is not None:
        previous_visits = state.select(
            "member_id", F.explode("visit_ids").alias("visit_id")
        )
        visits = visits.unionByName(previous_visits, allowMissingColumns=True)
        previous_totals = state.select("member_id", "cents", "alerted")
        spending = spending.unionByName(previous_totals, allowMissingColumns=True)

    already_seen = F.bool_or(F.col("load_time").isNull())
    distinct_visits = (
        visits.filter(F.col("visit_id").isNotNull())
        .groupBy("member_id", "visit_id")
        .agg(F.when(~already_seen, F.min("load_time")).alias("load_time"))
    )
    load_totals = (
        spending.unionByName(distinct_visits, allowMissingColumns=True)
        .groupBy("member_id", "load_time")
        .agg(
            zero_if_null(F.sum("cents")).alias("cents"),
            F.count("visit_id").alias("new_visits"),
            F.bool_or("alerted").alias("alerted"),
        )
    )

    cumulative_window = Window.partitionBy("member_id").orderBy(
        F.asc_nulls_first("load_time")
    )
    spending_exceeded = F.col("spent") > rules.high_spending
    visits_exceeded = F.col("visits") > rules.high_visits
    reason = (
        F.when(spending_exceeded & visits_exceeded, "both")
        .when(spending_exceeded, "spending")
        .otherwise("visits")
    )
    alert_time = F.col("load_time").alias("alert_time")
    breach = F.struct(alert_time, reason.alias("reason"), "spent", "visits")
    first_breach = F.min(F.when(spending_exceeded | visits_exceeded, breach))
    member_state = (
        load_totals.withColumn(
            "spent", from_cents(F.sum("cents").over(cumulative_window))
        )
        .withColumn("visits", F.sum("new_visits").over(cumulative_window))
        .groupBy("member_id")
        .agg(
            F.sum("cents").alias("cents"),
            (F.bool_or("alerted") | first_breach.isNotNull()).alias("alerted"),
            F.when(~F.bool_or("alerted"), first_breach).alias("alert"),
        )
    )

    # A member over the visit threshold has already triggered an alert, so extra IDs can be dropped.
    capped_visits = top_per_key(
        distinct_visits,
        ["member_id"],
        [F.asc("visit_id")],
        rules.high_visits,
        "position",
    )
    visit_ids = capped_visits.groupBy("member_id").agg(
        F.collect_list("visit_id").alias("visit_ids")
    )
    return member_state.join(visit_ids, "member_id", "left")
