"""Detect days when a member's behavior deviates from their historical baseline.

Activity is aggregated into steps: one row per member, day and event type. Each step is scored
against the member's history, falling back on their income bracket when history is sparse. Three
signals are measured, all as negative log-likelihoods (surprise), so they can be summed:

- pace: the event count in the last week is far above the member's historical rate;
- sequence: the transition from the previous event type is rare for this member (a Markov chain);
- amount: the amount spent or billed is far above the member's baseline for that event type.

Steps per member are bounded by days and event types, so window partitions stay small even for
pooled accounts.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.rules import is_emergency
from riskloom.operators.dedupe import first_per_key
from riskloom.operators.joins import lookup_join
from riskloom.storage.scratch import materialize

RECENT_DAYS = 7
# Minimum ratio of recent to baseline event rate, regardless of statistical significance.
MIN_PACE_RATIO = 2
# A longer gap in activity resets the baseline rate, so an outlier date can't dilute it.
MAX_IDLE_DAYS = 365
# Weight of the peer prior, as an equivalent number of the member's own steps.
PEER_WEIGHT = 5
# Variance floor, so event types with nearly constant amounts don't alert on a few cents.
MIN_LOG_VARIANCE = 0.05
# Each step uses about 1 KB of task memory during scoring.
STEPS_PER_TASK = 250_000

SIGNALS = ("pace", "sequence", "amount")


def detect_behavior_changes(
    members: DataFrame,
    claims: DataFrame,
    payments_df: DataFrame,
    min_surprise: float = 11.0,
    min_history: int = 5,
) -> DataFrame:
    """Return at most one alert per member and day, for members with enough history.

    ``surprise`` is the sum of the three signals, ``reason`` names the strongest, and
    ``explanation`` compares observed and expected behavior.
    """
    steps_df = materialize(_build_daily_steps(members, claims, payments_df))
    enriched_df = lookup_join(
        steps_df, _compute_peer_baselines(steps_df), ["income_bracket", "kind"]
    )
    scored_df = _score_steps(
        enriched_df.repartition(_estimate_scoring_partitions(steps_df), "member_id")
    )
    score_cols = [f"{signal}_surprise" for signal in SIGNALS]
    alerts_df = scored_df.withColumn("surprise", sum(map(F.col, score_cols))).filter(
        (F.col("earlier_steps") >= min_history) & (F.col("surprise") >= min_surprise)
    )
    top_signal = F.greatest(
        *[
            F.struct(
                F.col(name).alias("size"),
                F.lit(signal).alias("reason"),
                text.alias("text"),
            )
            for signal, name, text in zip(SIGNALS, score_cols, _build_explanations())
        ]
    )
    return first_per_key(alerts_df, ["member_id", "day"], [F.desc("surprise")]).select(
        "member_id",
        F.date_from_unix_date("day").alias("alert_date"),
        "surprise",
        top_signal["reason"].alias("reason"),
        top_signal["text"].alias("explanation"),
        *score_cols,
    )


def _build_daily_steps(
    members: DataFrame, claims: DataFrame, payments_df: DataFrame
) -> DataFrame:
    visit_kind = F.when(is_emergency(), "emergency visit").otherwise("planned visit")
    payment_kind = F.concat(
        F.coalesce(F.lower("category"), F.lit("other")), F.lit(" payment")
    )
    events_df = (
        claims.select("member_id", F.unix_date("visit_date"), visit_kind, "billed_amt")
        .union(
            payments_df.select(
                "member_id", F.unix_date("txn_date"), payment_kind, "amount"
            )
        )
        .toDF("member_id", "day", "kind", "amount")
    )
    return (
        events_df.groupBy("member_id", "day", "kind")
        .agg(
            F.count("*").alias("events"),
            F.avg(F.when(F.col("amount") > 0, F.ln("amount"))).alias("log_amount"),
        )
        .join(members.select("member_id", "income_bracket"), "member_id")
    )


def _compute_peer_baselines(steps_df: DataFrame) -> DataFrame:
    share = F.count("*") / F.sum(F.count("*")).over(
        Window.partitionBy("income_bracket")
    )
    return materialize(
        steps_df.groupBy("income_bracket", "kind").agg(
            share.alias("peer_share"),
            F.avg("log_amount").alias("peer_log_amount"),
            F.greatest(F.var_pop("log_amount"), F.lit(MIN_LOG_VARIANCE)).alias(
                "peer_variance"
            ),
        )
    )


def _estimate_scoring_partitions(steps_df: DataFrame) -> int:
    """Return enough partitions to use all cores and cap each at about ``STEPS_PER_TASK`` rows.

    Spark would size partitions by compressed shuffle bytes, but each task holds its rows
    uncompressed, once per window sort order, which takes about 40 times as much memory.
    """
    num_cores = steps_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(steps_df.count() / STEPS_PER_TASK), num_cores)


def _score_steps(steps_df: DataFrame) -> DataFrame:
    """Add the member's historical baselines and the three surprise scores to each step."""

    def member_window(*keys: str) -> WindowSpec:
        return Window.partitionBy("member_id", *keys).orderBy("day", "kind")

    def history_window(*keys: str) -> WindowSpec:
        return member_window(*keys).rowsBetween(Window.unboundedPreceding, -1)

    def smooth(member_total: Column, member_count: Column, prior: Column) -> Column:
        return (zero_if_null(member_total) + PEER_WEIGHT * prior) / (
            member_count + PEER_WEIGHT
        )

    def count_past(*keys: str) -> Column:
        return F.count("*").over(history_window(*keys))

    idle_days = F.col("day") - F.lag("day").over(member_window())
    session_id = F.count_if(F.col("idle_days") > MAX_IDLE_DAYS).over(member_window())
    steps_df = steps_df.withColumn("idle_days", idle_days).withColumn(
        "spell", session_id
    )
    session_window = Window.partitionBy("member_id", "spell").orderBy("day")
    baseline_window = session_window.rangeBetween(
        Window.unboundedPreceding, -RECENT_DAYS
    )
    past_events = zero_if_null(F.sum("events").over(baseline_window))
    history_df = steps_df.withColumns(
        {
            "previous_kind": F.lag("kind").over(member_window()),
            "earlier_steps": count_past(),
            "past_events": past_events,
            "recent_events": F.sum("events").over(session_window) - past_events,
            "past_days": F.col("day")
            - F.min("day").over(session_window)
            - RECENT_DAYS
            + 1,
        }
    )

    kind_share = smooth(count_past("kind"), F.col("earlier_steps"), F.col("peer_share"))
    baselines_df = history_df.withColumns(
        {
            "usual_events": F.try_divide(
                RECENT_DAYS * F.col("past_events"), "past_days"
            ),
            "chance": smooth(
                count_past("previous_kind", "kind"),
                count_past("previous_kind"),
                kind_share,
            ),
            "usual_log_amount": smooth(
                F.sum("log_amount").over(history_window("kind")),
                F.count("log_amount").over(history_window("kind")),
                F.col("peer_log_amount"),
            ),
        }
    )
    log_excess = F.greatest(F.col("log_amount") - F.col("usual_log_amount"), F.lit(0.0))
    return baselines_df.withColumns(
        {
            "pace_surprise": _pace_surprise(),
            "sequence_surprise": -F.ln("chance"),
            "amount_surprise": log_excess**2 / (2 * F.col("peer_variance")),
        }
    )


def _pace_surprise() -> Column:
    """Compute the log-likelihood ratio of separate recent and past Poisson rates vs. one rate."""
    recent = F.col("recent_events")
    past = F.col("past_events")
    past_days = F.col("past_days")
    rate = (recent + past) / (RECENT_DAYS + past_days)
    log_ratio = recent * F.ln(recent / RECENT_DAYS / rate) + past * F.ln(
        past / past_days / rate
    )
    is_rate_spike = (past > 0) & (recent >= MIN_PACE_RATIO * F.col("usual_events"))
    return F.when(is_rate_spike, log_ratio).otherwise(0.0)


def _build_explanations() -> list[Column]:
    """Build one explanation string per signal, in ``SIGNALS`` order."""
    events = F.col("recent_events")
    days = F.lit(RECENT_DAYS)
    percent = 100 * F.col("chance")
    amount = F.exp("log_amount")
    baseline_amount = F.exp("usual_log_amount")
    return [
        F.format_string(
            "%d events in %d days, usually %.1f", events, days, "usual_events"
        ),
        F.format_string(
            "%s after %s, a chance of %.2f%%", "kind", "previous_kind", percent
        ),
        F.format_string(
            "%s of about %.0f, usually %.0f", "kind", amount, baseline_amount
        ),
    ]
