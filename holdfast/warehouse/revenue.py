"""Revenue at risk, recommended action and contact priority for each customer."""

from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, create_map, desc, lit, when

from holdfast.operators.running import with_row_numbers
from holdfast.warehouse import rules
from holdfast.warehouse.scoring import label_by_threshold

RANKS = ("priority_rank_in_segment", "global_priority_rank")
RISK_COLUMNS = (
    "user_id",
    "plan",
    "country",
    "segment",
    "churn_score",
    "total_revenue",
    "recency_days",
    "frequency",
    "avg_order_value",
    "total_events",
    "revenue_at_risk",
    "potential_recovery_value",
    *RANKS,
    "revenue_tier",
    "recommended_action",
)

_PERCENT = Decimal("0.01")


def exposure(score_col: str = "churn_score") -> Column:
    """Return ``score_col`` percent of total revenue as an exact decimal, or null on overflow."""
    revenue = col("total_revenue").try_cast("decimal(18,2)")
    return revenue * col(score_col).try_cast("decimal(13,2)") * _PERCENT


def rounded_exposure(score_col: str = "churn_score", percent: int = 100) -> Column:
    """Return the given percentage of ``exposure``, rounded to the cent.

    Amounts that overflow the decimal fall back to a double, which is too coarse to need rounding.
    """
    exact = (
        exposure(score_col)
        if percent == 100
        else exposure(score_col) * (percent * _PERCENT)
    )
    approx = col("total_revenue") * (col(score_col) * (percent / 10_000))
    return coalesce(F.round(exact, 2).cast("double"), approx)


def with_risk(scores_df: DataFrame) -> DataFrame:
    """Add revenue at risk, potential recovery value, revenue tier and recommended action."""
    revenue = col("total_revenue")
    action_map = create_map(*map(lit, chain(*rules.SEGMENT_ACTIONS.items())))
    churned_action = when(revenue >= rules.WIN_BACK_REVENUE, rules.WIN_BACK).otherwise(
        rules.IGNORE
    )
    return scores_df.withColumns(
        {
            "revenue_at_risk": rounded_exposure(),
            "potential_recovery_value": rounded_exposure(
                percent=rules.RECOVERY_PERCENT
            ),
            "revenue_tier": label_by_threshold(
                revenue, rules.TIER_THRESHOLDS, rules.LOWEST_TIER
            ),
            "recommended_action": coalesce(action_map[col("segment")], churned_action),
        }
    )


def priority_order() -> list[Column]:
    """Return the sort keys: unrounded revenue at risk (descending, nulls last), then ``user_id``.

    The rounded value comes first only because doubles sort much faster than decimals.
    """
    return [desc("revenue_at_risk"), exposure().desc(), asc("user_id")]


def with_ranks(risk_df: DataFrame) -> DataFrame:
    """Build the revenue-at-risk table with global and per-segment priority ranks."""
    unranked_df = risk_df.select(
        *[column for column in RISK_COLUMNS if column not in RANKS]
    )
    return with_row_numbers(
        unranked_df,
        priority_order(),
        priority_rank_in_segment=["segment"],
        global_priority_rank=[],
    ).select(*RISK_COLUMNS)
