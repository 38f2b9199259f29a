"""Churn scoring: a weighted average of four sub-scores, bucketed into segments.

Each sub-score ranges from 0 (lowest risk) to 100 (highest risk) and normalizes a feature by its
*bound*, the 95th percentile across all buyers. Bounds are integers scaled by 10,000. Scores are
rounded half away from zero, matching exact arithmetic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    explode,
    lit,
    nullifzero,
    when,
)

from holdfast.functions.exact import (
    capped_hundredths,
    from_hundredths,
    hundredths,
    scale_rounded,
)
from holdfast.operators.selection import overall_percentiles
from holdfast.warehouse import rules
from holdfast.warehouse.rules import FACTORS, Factor

SUB_SCORES = tuple(factor.score for factor in FACTORS)
SCORE_COLUMNS = (
    "user_id",
    "plan",
    "country",
    "total_revenue",
    "recency_days",
    "frequency",
    "avg_order_value",
    "total_events",
    *SUB_SCORES,
    "churn_score",
    "segment",
)

# Accuracy for approx_percentile: the relative rank error is at most 1 / accuracy.
_ESTIMATE_ACCURACY = 5_000

Bounds = Mapping[str, Column | int | None]


def is_buyer() -> Column:
    """Return a predicate for users eligible for scoring: those with at least one dated order."""
    return col("recency_days") < rules.MISSING_DAYS_SENTINEL


def exact_bounds_by_group(
    buyers_df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, int]:
    """Compute exact bounds for a few fixed groups, keyed by bound name and group values."""
    measures = [_factor_hundredths(factor).alias(factor.bound) for factor in FACTORS]
    unpivoted_df = buyers_df.unpivot(list(group_cols), measures, "name", "value")
    return overall_percentiles(
        unpivoted_df, "value", ["name", *group_cols], rules.BOUND_PERCENTILE
    )


def exact_bounds(buyers_df: DataFrame) -> Bounds:
    """Return the four exact bounds by name, or an empty mapping if there are no buyers."""
    return {
        name: bound for (name,), bound in exact_bounds_by_group(buyers_df, []).items()
    }


def estimated_bounds(buyers_df: DataFrame) -> Bounds:
    """Approximate ``exact_bounds`` in a single pass using fixed-size sketches."""
    quantile = rules.BOUND_PERCENTILE / 100
    estimates = [
        approx_percentile(_factor_hundredths(factor), quantile, _ESTIMATE_ACCURACY)
        * 100
        for factor in FACTORS
    ]
    return {
        factor.bound: estimate
        for factor, estimate in zip(
            FACTORS, buyers_df.agg(*estimates).first(), strict=True
        )
    }


def with_scores(buyers_df: DataFrame, bounds: Bounds) -> DataFrame:
    """Add the four sub-scores, ``churn_score`` and ``segment``.

    A feature with a bound of 0 cannot be normalized, so its sub-score and the churn score are null.
    """
    sub_scores = {
        factor.score: _sub_score(factor, bounds.get(factor.bound)) for factor in FACTORS
    }
    # The explode stops Spark from inlining the whole expression into every filter and sort key.
    churn_score = explode(array(weighted_score(rules.WEIGHTS)))
    return (
        buyers_df.withColumns(sub_scores)
        .withColumn("churn_score", churn_score)
        .withColumn("segment", segment_of(col("churn_score")))
    )


def _factor_hundredths(factor: Factor) -> Column:
    return (capped_hundredths if factor.feature == "total_revenue" else hundredths)(
        factor.feature
    )


def _sub_score(factor: Factor, bound: Column | int | None) -> Column:
    limit = nullifzero(lit(bound).cast("long"))
    value = _factor_hundredths(factor)
    capped = when(value * 100.0 / limit >= 1, limit).otherwise(value * 100)
    raw_risk = capped if factor.more_is_riskier else limit - capped
    return from_hundredths(scale_rounded(raw_risk, 10_000, limit))


def weighted_score(weight_percents: Sequence[int]) -> Column:
    """Return the churn score from the rounded sub-scores, or null if any sub-score is null."""
    score_weights = zip(SUB_SCORES, weight_percents, strict=True)
    weighted_sum = sum(hundredths(score) * weight for score, weight in score_weights)
    return F.round(weighted_sum, -2) / 10_000


def segment_of(score: Column) -> Column:
    """Map a churn score to its segment. A null score shows no risk, so it defaults to Active."""
    return label_by_threshold(score, rules.SEGMENT_THRESHOLDS, rules.ACTIVE)


def label_by_threshold(
    value: Column, thresholds: Mapping[str, int], default_label: str
) -> Column:
    """Return the first label whose threshold ``value`` meets, or ``default_label`` otherwise."""
    matches = [
        when(value >= threshold, label) for label, threshold in thresholds.items()
    ]
    return coalesce(*matches, lit(default_label))
