"""Churn score attribution, weight sensitivity and comparisons with other customer metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from holdfast.functions.exact import (
    amount_mean,
    amount_sum,
    amount_sum_or_zero,
    capped_hundredths,
    hundredths,
    to_cents,
)
from holdfast.operators.joins import join_null_safe
from holdfast.operators.quantiles import percentile_amount, percentiles
from holdfast.operators.selection import values_at
from holdfast.warehouse import rules
from holdfast.warehouse.revenue import rounded_exposure
from holdfast.warehouse.rules import FACTORS
from holdfast.warehouse.scoring import (
    Bounds,
    is_buyer,
    segment_of,
    weighted_score,
    with_scores,
)

# Weights in percent for recency, frequency, monetary value and activity.
SCENARIOS = {
    "baseline": rules.WEIGHTS,
    "equal": (25, 25, 25, 25),
    "recency_heavy": (70, 10, 10, 10),
}
GRADES = 5


def score_contributions(scores: DataFrame) -> DataFrame:
    """Return each customer's points per factor and the factor furthest above its mean."""
    scored = scores.where(col("churn_score").isNotNull())
    points = [hundredths(factor.score) * factor.weight_percent for factor in FACTORS]
    n, *totals = scored.agg(count("*"), *[zeroifnull(F.sum(p)) for p in points]).first()

    # Represent each mean as an integer quotient and remainder so deviations compare exactly:
    # by integer part first, then by remainder, with the factor position as the tiebreaker.
    deviations = []
    for position, factor in enumerate(FACTORS):
        quotient, remainder = divmod(totals[position], max(n, 1))
        deviations.append(
            struct(
                (points[position] - quotient).alias("whole"),
                lit(-remainder).cast("long").alias("remainder"),
                lit(-position).alias("position"),
                lit(factor.name).alias("factor"),
            )
        )
    return scored.select(
        "user_id",
        "segment",
        "churn_score",
        *[
            (p / 10_000).alias(f"{f.name}_points")
            for f, p in zip(FACTORS, points, strict=True)
        ],
        greatest(*deviations)["factor"].alias("main_driver"),
    )


def evaluate_weight_scenarios(
    scores: DataFrame, scenarios: Mapping[str, Sequence[int]] = SCENARIOS
) -> DataFrame:
    """Aggregate users and revenue at risk by weight scenario, current segment and new segment."""
    new_scores = [
        weighted_score(weights).alias(name) for name, weights in scenarios.items()
    ]
    new_segment = segment_of(col("score")).alias("scenario_segment")
    return (
        scores.select(
            col("segment").alias("current_segment"), "total_revenue", *new_scores
        )
        .unpivot(["current_segment", "total_revenue"], None, "scenario", "score")
        .groupBy("scenario", "current_segment", new_segment)
        .agg(
            count("*").alias("user_count"),
            amount_sum(to_cents(rounded_exposure("score"))).alias(
                "total_revenue_at_risk"
            ),
        )
    )


def rfm_grades(buyers: DataFrame) -> DataFrame:
    """Assign buyers quintile grades from 1 (worst) to 5 for recency, frequency and revenue.

    Avoids a global ranking: a buyer has at least k others strictly below them if and only if they
    exceed the k-th lowest value, so four cutoffs per metric determine all grades.
    """
    metrics = {
        "recency_grade": -col("recency_days"),
        "frequency_grade": col("frequency"),
        "monetary_grade": capped_hundredths("total_revenue"),
    }

    def get_quintile_ranks(n: int) -> list[int]:
        return [(n * step + GRADES - 1) // GRADES for step in range(1, GRADES)]

    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    quintiles = values_at(
        buyers.unpivot([], metric_cols, "name", "merit"),
        "merit",
        ["name"],
        get_quintile_ranks,
    )
    cutoffs = {name: values.found for (name,), values in quintiles.items()}
    grades = []
    for name, metric in metrics.items():
        above_cutoff = [
            (metric > cutoff).cast("int") for cutoff in cutoffs.get(name, [])
        ]
        grades.append(sum(above_cutoff, lit(1)).alias(name))
    return buyers.select("user_id", *grades).withColumn(
        "rfm_code", concat_ws("", *metrics)
    )


def reconcile_with_source(profiles: DataFrame, bounds: Bounds) -> DataFrame:
    """Compare source LTV and active flags with computed revenue and segments by plan and channel."""
    group_keys = ["plan", "channel"]
    reported = capped_hundredths("reported_ltv")
    observed = capped_hundredths("total_revenue")
    users = profiles.withColumn("gap", reported - observed)

    def count_flagged_buyers(flag: int, segment: str) -> Column:
        return count_if(
            is_buyer() & (col("is_active") == flag) & (col("segment") == segment)
        )

    totals = (
        with_scores(users, bounds)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("user_count"),
            count("gap").alias("compared_users"),
            amount_sum_or_zero(reported).alias("reported_total"),
            amount_sum_or_zero(when(reported.isNotNull(), observed)).alias(
                "observed_total"
            ),
            amount_mean(F.abs("gap")).alias("mean_abs_gap"),
            count_flagged_buyers(1, rules.CHURNED).alias("flagged_active_churned"),
            count_flagged_buyers(0, rules.ACTIVE).alias("flagged_inactive_active"),
        )
    )
    medians = percentiles(users, "gap", group_keys, [50])
    flag_cols = ("flagged_active_churned", "flagged_inactive_active")
    return join_null_safe(totals, medians, group_keys, "left").select(
        *totals.drop(*flag_cols).columns,
        percentile_amount("p50").alias("median_gap"),
        *flag_cols,
    )
