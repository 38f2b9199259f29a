"""The five business views and the action list export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, col, count, count_if, desc, lit

from holdfast.functions.exact import (
    amount_sum,
    capped_hundredths,
    from_hundredths,
    hundredths,
    rounded_mean,
    scale_rounded,
    to_cents,
)
from holdfast.operators.quantiles import percentile_amount
from holdfast.operators.running import with_dense_rank
from holdfast.operators.selection import overall_percentile
from holdfast.sources.tables import Records
from holdfast.warehouse import rules
from holdfast.warehouse.scoring import SUB_SCORES


def _top_n_with_user_details(
    df: DataFrame, users: Records, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows with name and email. A broadcast join avoids shuffling users."""
    top_df = broadcast(df.orderBy(*order).limit(n))
    enriched_df = (
        users.frame.select("user_id", "name", "email")
        .join(top_df, "user_id")
        .distinct()
    )
    return enriched_df.coalesce(1).orderBy(*order)


def needs_contact() -> Column:
    """Return a predicate for customers whose recommended action is retention or win-back."""
    return ~col("recommended_action").isin(rules.UPSELL, rules.IGNORE)


def action_list(ranked_df: DataFrame, users: Records) -> DataFrame:
    """Return the top-priority customers to contact. ``rank`` is global, so it can have gaps."""
    targets_df = ranked_df.where(needs_contact()).withColumnRenamed(
        "global_priority_rank", "rank"
    )
    return _top_n_with_user_details(
        targets_df, users, [asc("rank")], rules.ACTION_LIST_LENGTH
    ).select(
        "rank",
        "user_id",
        "name",
        "email",
        "plan",
        "country",
        "segment",
        "churn_score",
        "total_revenue",
        "revenue_at_risk",
        "potential_recovery_value",
        "recommended_action",
        "recency_days",
        "frequency",
        "avg_order_value",
        "revenue_tier",
    )


def explained_action_list(actions_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join the sub-scores onto the ``action_list`` and select the export columns."""
    details_df = scores_df.select(
        "user_id", "total_events", "days_since_event", *SUB_SCORES
    )
    return details_df.join(
        broadcast(actions_df.limit(rules.ACTION_LIST_LENGTH)), "user_id"
    ).select(
        "user_id",
        "plan",
        "country",
        "total_revenue",
        "recency_days",
        "frequency",
        "avg_order_value",
        "total_events",
        "days_since_event",
        *SUB_SCORES,
        "churn_score",
        "segment",
        "revenue_at_risk",
        "potential_recovery_value",
        col("rank").alias("global_priority_rank"),
        "revenue_tier",
        "recommended_action",
        "name",
        "email",
    )


def vip_threshold(profiles_df: DataFrame) -> Column:
    """Compute the minimum VIP revenue as a percentile over customers with positive revenue."""
    paying_df = profiles_df.where(col("total_revenue") > 0)
    cutoff = overall_percentile(
        paying_df, capped_hundredths("total_revenue"), rules.VIP_PERCENTILE
    )
    return percentile_amount(lit(cutoff).cast("long"))


def _is_vip(threshold: Column) -> Column:
    return (col("total_revenue") >= threshold) & (col("segment") == rules.ACTIVE)


def vip_ranks(scores_df: DataFrame, threshold: Column) -> DataFrame:
    """Return only the ``user_id`` and ``revenue_rank`` columns of the ``vip_list``."""
    vip_df = scores_df.where(_is_vip(threshold)).select("user_id", "total_revenue")
    return with_dense_rank(vip_df, "total_revenue", "user_id", "revenue_rank").drop(
        "total_revenue"
    )


def vip_list(scores_df: DataFrame, users: Records, threshold: Column) -> DataFrame:
    """Return active customers at or above the revenue threshold, with a dense rank by revenue."""
    vip_df = scores_df.where(_is_vip(threshold))
    profile_cols = (
        "plan",
        "country",
        "total_revenue",
        "frequency",
        "avg_order_value",
        "recency_days",
        "total_events",
        "churn_score",
        "segment",
    )
    enriched_df = users.by_key("name", "email").join(
        vip_df.select("user_id", *profile_cols), "user_id"
    )
    return with_dense_rank(enriched_df, "total_revenue", "user_id", "revenue_rank")


def win_back_list(risk_df: DataFrame, users: Records) -> DataFrame:
    """Return the win-back candidates with the highest potential recovery value."""
    order = [desc("potential_recovery_value"), asc("user_id")]
    targets_df = risk_df.where(col("recommended_action") == rules.WIN_BACK).select(
        "user_id",
        "plan",
        "country",
        "total_revenue",
        "recency_days",
        "churn_score",
        "revenue_at_risk",
        "potential_recovery_value",
        "recommended_action",
    )
    return _top_n_with_user_details(
        targets_df, users, order, rules.WIN_BACK_LIST_LENGTH
    )


def loss_sort_order() -> list[Column]:
    return [desc("total_revenue_at_risk"), asc("segment")]


def loss_summary(risk_df: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue, revenue at risk and potential recovery by segment."""
    revenue_cents = to_cents("total_revenue")
    return (
        risk_df.groupBy("segment")
        .agg(
            count("*").alias("customer_count"),
            amount_sum(revenue_cents).alias("total_revenue"),
            amount_sum(to_cents("revenue_at_risk")).alias("total_revenue_at_risk"),
            rounded_mean(hundredths("churn_score")).alias("avg_churn_score"),
            amount_sum(to_cents("potential_recovery_value")).alias(
                "total_potential_recovery"
            ),
            rounded_mean(revenue_cents).alias("avg_customer_revenue"),
        )
        .coalesce(1)
        .orderBy(*loss_sort_order())
    )


def cohort_summary(scores_df: DataFrame) -> DataFrame:
    """Aggregate revenue and churn metrics for scored users by sign-up month and plan."""
    revenue_cents = to_cents("total_revenue")
    churned_count = count_if(col("segment") == rules.CHURNED)
    return (
        scores_df.where(col("cohort_month").isNotNull())
        .groupBy("cohort_month", "plan")
        .agg(
            count("*").alias("cohort_size"),
            rounded_mean(revenue_cents).alias("avg_revenue"),
            amount_sum(revenue_cents).alias("total_revenue"),
            rounded_mean(hundredths("churn_score")).alias("avg_churn_score"),
            churned_count.alias("churned_users"),
            count_if(col("segment") == rules.ACTIVE).alias("active_users"),
            from_hundredths(scale_rounded(churned_count, 10_000, count("*"))).alias(
                "churn_rate_pct"
            ),
        )
        .orderBy("cohort_month", "plan")
    )
