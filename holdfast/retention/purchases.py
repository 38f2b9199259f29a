"""Purchase behavior of known users over time. These reports need orders and users, but no scores.

Orders are pre-aggregated by user and month (or day) before the join to users. This limits skew:
even the most active account has at most one row per calendar period.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    posexplode,
    product,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.clock import to_date, month_index, format_month_index
from holdfast.functions.exact import amount_sum, from_hundredths, to_cents
from holdfast.operators.joins import lookup_join
from holdfast.sources.tables import Records
from holdfast.warehouse import rules
from holdfast.warehouse.features import counted


def leakage(users: Records, orders: Records) -> DataFrame:
    """Aggregate counted, returned and cancelled revenue by month and category."""
    user_orders = counted(orders.having("user_id"))
    unique_orders = user_orders.unique(
        "user_id",
        "category",
        month_index("created_at").alias("month"),
        to_cents("net_amount").alias("cents"),
        (col("status") == rules.RETURNED).alias("returned"),
        (col("status") == rules.CANCELLED).alias("cancelled"),
    )
    matched_orders = lookup_join(
        unique_orders,
        users.keys(),
        ["user_id"],
        "left_semi",
        keys_like=user_orders.frame,
    )
    cents = col("cents")
    total_cents = zeroifnull(F.sum(cents))
    returned_cents, cancelled_cents = (
        zeroifnull(F.sum(when(col(flag), cents))) for flag in ("returned", "cancelled")
    )
    return (
        matched_orders.groupBy(col("month").alias("order_month"), "category")
        .agg(
            count("*").alias("order_count"),
            count_if("returned").alias("return_count"),
            count_if("cancelled").alias("cancel_count"),
            from_hundredths(total_cents).alias("counted_revenue"),
            from_hundredths(returned_cents).alias("returned_revenue"),
            from_hundredths(cancelled_cents).alias("cancelled_revenue"),
            try_divide(returned_cents + cancelled_cents, total_cents).alias(
                "leakage_share"
            ),
        )
        .withColumn("order_month", format_month_index("order_month"))
    )


def _monthly_buyer_revenue(orders: Records) -> DataFrame:
    """Sum revenue in ``cents`` for each buyer and ``month`` in which they ordered."""
    unique_orders = counted(orders.having("user_id", "created_at")).unique(
        "user_id",
        month_index("created_at").alias("month"),
        to_cents("net_amount").alias("cents"),
    )
    return unique_orders.groupBy("user_id", "month").agg(
        zeroifnull(F.sum("cents")).alias("cents")
    )


def monthly_growth_accounting(users: Records, orders: Records) -> DataFrame:
    """Aggregate monthly buyers and revenue as new, retained, reactivated or lapsed that month."""
    month = col("month")
    user_window = Window.partitionBy("user_id").orderBy(month)
    prev_month = lag(month).over(user_window)
    next_month = lead(month).over(user_window)
    buyer_status = when(prev_month.isNull(), "new").when(
        prev_month == month - 1, "retained"
    )
    buyers = (
        _monthly_buyer_revenue(orders)
        .join(users.keys(), "user_id")
        .select(
            month,
            "cents",
            buyer_status.otherwise("reactivated").alias("arrival"),
            next_month.eqNullSafe(month + 1).alias("stays"),
        )
    )
    movements_by_offset = when(col("stays"), array("arrival")).otherwise(
        array("arrival", lit("lapsed"))
    )
    movements = (
        buyers.select(
            month, "cents", posexplode(movements_by_offset).alias("ahead", "movement")
        )
        .groupBy((month + col("ahead")).alias("month"), "movement")
        .agg(count("*").alias("user_count"), amount_sum("cents").alias("revenue"))
    )
    # The unpartitioned window is safe with at most four rows per month. Drop the last month,
    # which contains only lapses that have not happened yet.
    return (
        movements.withColumn("is_past", month < F.max(month).over(Window.partitionBy()))
        .where("is_past")
        .select(
            format_month_index(month).alias("order_month"),
            "movement",
            "user_count",
            "revenue",
        )
    )


def cohort_curves(users: Records, orders: Records) -> DataFrame:
    """Compute retention and cumulative revenue per user by sign-up cohort and month offset."""
    user_cohorts = users.having("created_at").unique(
        month_index("created_at").alias("cohort")
    )
    cohort_sizes = user_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    cumulative_window = Window.partitionBy("cohort").orderBy("month_offset")
    return (
        _monthly_buyer_revenue(orders)
        .join(user_cohorts, "user_id")
        .where(col("month") >= col("cohort"))
        .groupBy("cohort", (col("month") - col("cohort")).alias("month_offset"))
        .agg(count("*").alias("buyers"), F.sum("cents").alias("cents"))
        .join(cohort_sizes, "cohort")
        .select(
            format_month_index("cohort").alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "buyers",
            (col("buyers") / col("cohort_size")).alias("retention_rate"),
            from_hundredths("cents").alias("revenue"),
            (
                from_hundredths(F.sum("cents").over(cumulative_window))
                / col("cohort_size")
            ).alias("cumulative_revenue_per_user"),
        )
    )


def survival_curves(
    users: Records, orders: Records, snapshot_date: date | None
) -> DataFrame:
    """Compute Kaplan-Meier curves per plan for the time to a buyer's second distinct order date.

    Buyers who have not reordered by the snapshot date are right-censored at that date.
    """
    snapshot = lit(snapshot_date).cast("date")
    order_dates = (
        counted(orders.having("user_id"))
        .frame.select("user_id", to_date("created_at").alias("day"))
        .where(col("day") <= snapshot)
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    reorder_date = when(count("*") > 1, F.max("day"))
    durations = (
        order_dates.withColumn("nth", row_number().over(user_window))
        .where(col("nth") <= 2)
        .groupBy("user_id")
        .agg(
            datediff(coalesce(reorder_date, snapshot), F.min("day")).alias(
                "duration_days"
            ),
            reorder_date.isNotNull().alias("reordered"),
        )
    )
    plan_window = Window.partitionBy("plan")
    step_survival = 1 - col("reorders") / col("at_risk")
    return (
        durations.join(users.by_key("plan"), "user_id")
        .groupBy("plan", "duration_days")
        .agg(count("*").alias("buyers"), count_if("reordered").alias("reorders"))
        .withColumn(
            "at_risk", F.sum("buyers").over(plan_window.orderBy(desc("duration_days")))
        )
        .where(col("reorders") > 0)
        .withColumn(
            "survival",
            product(step_survival).over(plan_window.orderBy("duration_days")),
        )
        .select("plan", "duration_days", "at_risk", "reorders", "survival")
    )
