"""Campaign planning: risk breakdowns, customer worklists and holdout assignment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    count_if,
    date_add,
    datediff,
    grouping_id,
    lit,
    row_number,
    xxhash64,
)

from holdfast.functions.exact import (
    amount_mean,
    amount_sum,
    div,
    from_hundredths,
    to_cents,
)
from holdfast.operators.running import with_row_numbers, with_running_totals
from holdfast.sources.tables import Records
from holdfast.warehouse import rules
from holdfast.warehouse.revenue import priority_order

WORKLIST_LENGTH = 50
HOLDOUT_PERCENT = 10


def risk_cube(risks: DataFrame) -> DataFrame:
    """Aggregate risk metrics over every grouping set of plan, country and channel.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up dimension. It distinguishes
    a subtotal from a group whose value is null.
    """
    dimensions = ("plan", "country", "channel")
    metrics = {
        "customer_count": count("*"),
        "churned_users": count_if(col("segment") == rules.CHURNED),
        "total_revenue": amount_sum(to_cents("total_revenue")),
        "total_revenue_at_risk": amount_sum(to_cents("revenue_at_risk")),
        "avg_churn_score": amount_mean(to_cents("churn_score")),
    }
    return (
        risks.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("rolled_up", *dimensions, *metrics)
    )


def concentration(risks: DataFrame) -> DataFrame:
    """Compute the cumulative share of customers and of revenue at risk in priority order.

    Customers with revenue at risk sort first, so numbering only them gives their global ranks.
    """
    at_risk = risks.where(col("revenue_at_risk") > 0).select(
        "user_id", "total_revenue", "churn_score", "revenue_at_risk"
    )
    running_totals = with_running_totals(
        at_risk, priority_order(), rank=lit(1), cents=to_cents("revenue_at_risk")
    )
    return running_totals.select(
        "user_id",
        col("rank").alias("global_priority_rank"),
        "revenue_at_risk",
        from_hundredths("cents").alias("cumulative_at_risk"),
        (col("cents") / col("cents_overall")).alias("cumulative_share"),
        (col("rank") / col("rank_overall")).alias("customer_share"),
    )


def build_worklists(
    ranked_risks: DataFrame, users: Records, top_n: int = WORKLIST_LENGTH
) -> DataFrame:
    """Return the highest-priority customers with a known email address per country and action.

    Spark applies the window group limit before the shuffle, so a large country causes no skew.
    """
    contactable_users = users.where(col("email") != rules.UNKNOWN_EMAIL).by_key(
        "name", "email"
    )
    window = Window.partitionBy("country", "recommended_action").orderBy(
        "global_priority_rank"
    )
    return (
        ranked_risks.where(col("recommended_action") != rules.IGNORE)
        .join(contactable_users, "user_id")
        .select(
            "country",
            "recommended_action",
            row_number().over(window).alias("list_position"),
            "user_id",
            "name",
            "email",
            "global_priority_rank",
            "potential_recovery_value",
        )
        .where(col("list_position") <= top_n)
    )


def find_overdue_customers(scores: DataFrame) -> DataFrame:
    """Return buyers with three or more orders whose recency exceeds twice their mean order gap."""
    span_days = datediff("last_order_date", "first_order_date")
    gap_count = col("frequency") - 1
    avg_gap = col("avg_order_gap_days")
    has_order_cadence = (
        (gap_count >= 2) & (avg_gap > 0) & (avg_gap != rules.MISSING_DAYS_SENTINEL)
    )
    return scores.where(
        has_order_cadence & (col("recency_days") * gap_count > 2 * span_days)
    ).select(
        "user_id",
        "segment",
        "frequency",
        "recency_days",
        avg_gap,
        (col("recency_days") / avg_gap).alias("overdue_ratio"),
        date_add("last_order_date", ceil(avg_gap).cast("int")).alias(
            "expected_order_date"
        ),
        "total_revenue",
    )


def assign_holdout(
    risks: DataFrame, *extra_cols: str, campaign: str = "holdout"
) -> DataFrame:
    """Assign exactly 10% (rounded down) of each action and tier stratum to the control group.

    Users are ordered by a hash of campaign and user ID, so assignment is independent of row order
    and mostly stable across score refreshes. ``extra_cols`` are passed through to the output.
    """
    strata_cols = ("recommended_action", "revenue_tier")
    actionable = risks.where(col("recommended_action") != rules.IGNORE)
    targets = actionable.select("user_id", *strata_cols, *extra_cols)
    hash_order = [xxhash64(lit(campaign), "user_id").asc(), asc("user_id")]
    numbered = with_row_numbers(targets, hash_order, turn=strata_cols)
    holdout_size = div(col("turn_overall") * HOLDOUT_PERCENT, 100)
    return numbered.select(
        *targets.columns, (col("turn") <= holdout_size).alias("is_holdout")
    )
