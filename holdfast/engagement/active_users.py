"""Distinct active user counts: exact over rolling windows, or approximate from HLL sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from holdfast.functions.clock import to_date, month_index, format_month_index
from holdfast.sources.tables import Records

WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def count_rolling_active_users(events: Records) -> DataFrame:
    """Count distinct users over trailing 1-, 7- and 30-day windows for each day with events.

    Each user is counted once per window, on their latest active day in it. An active day remains
    the latest until the user's next one, so only user counts aggregated by day and gap length
    need to be exploded across the windows.
    """
    max_window_days = max(WINDOW_DAYS.values())
    gap_days = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    gap_counts_df = (
        events.having("user_id", "event_ts")
        .frame.select("user_id", to_date("event_ts").alias("day"))
        .distinct()
        .select("day", least(gap_days, lit(max_window_days)).alias("stands_for"))
        .groupBy("day", "stands_for")
        .agg(count("*").alias("users"))
    )
    window_counts = [
        F.sum(when(col("age") < days, col("users"))).alias(name)
        for name, days in WINDOW_DAYS.items()
    ]
    return (
        gap_counts_df.withColumn(
            "age", explode(sequence(lit(0), col("stands_for") - 1))
        )
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(*window_counts)
        .where(col("daily_users").isNotNull())
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def build_daily_sketches(events: Records) -> DataFrame:
    """Build HyperLogLog sketches of users and sessions per day and platform."""

    def build_sketch(col_name: str) -> Column:
        # Hash first, because hll_sketch_agg ignores empty strings.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)

    return (
        events.having("event_ts")
        .frame.groupBy(to_date("event_ts").alias("day"), "platform")
        .agg(
            build_sketch("user_id").alias("users"),
            build_sketch("session_id").alias("sessions"),
        )
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per platform by day, by month and overall.

    Needs only the output of ``build_daily_sketches``. A day may have multiple sketches, for
    example when late-arriving events were aggregated separately.
    """
    period_cols = [
        col("day").cast("string").alias("day"),
        format_month_index(month_index("day")).alias("month"),
        lit("all").alias("all"),
    ]
    return (
        sketches.unpivot(
            ["platform", "users", "sessions"], period_cols, "period_type", "period"
        )
        .groupBy("period_type", "period", "platform")
        .agg(
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("approx_sessions"),
        )
    )
