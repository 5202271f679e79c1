"""Billing review reports: duplicate claims, outliers and audit samples."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import flag
from riskloom.functions.money import from_cents, to_cents
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import quantile, value_distribution, with_running_totals
from riskloom.storage.scratch import materialize

TREATMENT_KEY = ("member_id", "visit_date", "provider", "diagnosis", "billed_amt")


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return claims that have the same treatment key as a claim with a lower visit id."""
    has_required_fields = F.col("provider").isNotNull() & F.col("diagnosis").isNotNull()
    billed_claims = materialize(
        claims.filter(has_required_fields & (F.col("billed_amt") > 0)).select(
            "visit_id", *TREATMENT_KEY, "paid_amt"
        )
    )
    duplicate_groups = (
        billed_claims.groupBy(*TREATMENT_KEY)
        .agg(
            F.min("visit_id").alias("original_visit_id"),
            F.count("*").alias("times_billed"),
        )
        .filter(F.col("times_billed") > 1)
    )
    return (
        lookup_join(billed_claims, duplicate_groups, TREATMENT_KEY)
        .filter(F.col("visit_id") != F.col("original_visit_id"))
        .select(
            "visit_id",
            "original_visit_id",
            "member_id",
            "visit_date",
            "provider",
            "billed_amt",
            "paid_amt",
            "times_billed",
        )
    )


def find_billing_outliers(
    claims: DataFrame, min_claims: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return claims billed above their diagnosis's upper fence, ``Q3 + iqr_multiplier * IQR``."""
    billed_claims = materialize(
        claims.filter(
            F.col("diagnosis").isNotNull() & F.col("billed_amt").isNotNull()
        ).select("visit_id", "member_id", "provider", "diagnosis", "billed_amt")
    )
    margin_cents = iqr_multiplier * (to_cents("q3") - to_cents("q1"))
    fences = materialize(
        value_distribution(billed_claims, ["diagnosis"], "billed_amt")
        .filter(F.col("rows_total") >= min_claims)
        .groupBy("diagnosis")
        .agg(
            quantile("billed_amt", Fraction(1, 4)).alias("q1"),
            quantile("billed_amt", Fraction(3, 4)).alias("q3"),
        )
        .withColumn("fence", from_cents(to_cents("q3") + margin_cents))
    )
    return lookup_join(billed_claims, fences, ["diagnosis"]).filter(
        F.col("billed_amt") > F.col("fence")
    )


def draw_audit_sample(
    claims: DataFrame,
    high_cost_one_in: int = 10,
    other_one_in: int = 100,
    seed: int = 0,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Sample an exact fraction of claims, rounded up, stratified by provider and high-cost flag.

    Selects the claims with the lowest hashes of seed and visit id, so the sample is deterministic
    for a given seed regardless of input order or partitioning.
    """
    strata = claims.select(
        "visit_id",
        "provider",
        flag(rules.is_high_cost()).alias("is_high_cost"),
        "billed_amt",
    )
    hashed = strata.withColumn("lot", F.xxhash64(F.lit(seed), "visit_id"))
    ranked = with_running_totals(
        hashed,
        ["provider", "is_high_cost"],
        [F.asc("lot"), F.asc("visit_id")],
        {"claims": F.lit(1)},
    )
    stratum_size = F.col("claims_total")
    one_in = F.when(F.col("is_high_cost") == 1, high_cost_one_in).otherwise(
        other_one_in
    )
    sample_size = F.ceil(stratum_size / one_in)
    return ranked.filter(F.col("claims_so_far") <= sample_size).select(
        *strata.columns,
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight")
    )
