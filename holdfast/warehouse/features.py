"""Per-user recency, frequency, revenue and engagement features.

Orders and events are each aggregated to one row per user before joining, so high-volume users do
not skew the joins. Spark prunes features that are not selected downstream, and can skip the events
scan entirely.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    zeroifnull,
)

from holdfast.functions.clock import to_date, month_index, format_month_index
from holdfast.functions.exact import amount_mean, amount_sum, to_cents
from holdfast.sources.tables import Records
from holdfast.warehouse import rules

EVENT_SUMS = ("total_events", "total_sessions", "total_time_sec", *rules.EVENT_FEATURES)
FEATURE_COLUMNS = (
    "user_id",
    "cohort_month",
    "plan",
    "country",
    "channel",
    "is_active",
    "reported_ltv",
    "recency_days",
    "frequency",
    "total_revenue",
    "avg_order_value",
    "last_order_date",
    "first_order_date",
    "avg_order_gap_days",
    "return_count",
    "cancel_count",
    *EVENT_SUMS,
    "last_event_date",
    "days_since_event",
)
# Maps each feature that counts days up to the snapshot date to its source date column.
DAY_COUNTS = {"recency_days": "last_order_date", "days_since_event": "last_event_date"}
_ORDER_SUMS = (
    "frequency",
    "total_revenue",
    "avg_order_value",
    "return_count",
    "cancel_count",
)


def counted(orders: Records) -> Records:
    """Return the orders that count towards frequency and revenue."""
    return orders.where(col("status").isin(*rules.COUNTED_STATUSES))


def filter_completed_orders(orders: Records) -> DataFrame:
    """Return completed orders without deduplicating them."""
    return orders.frame.where(col("status") == rules.COMPLETED)


def find_snapshot_date(orders: Records) -> date | None:
    """Return the date of the latest completed order, the reference date for recency."""
    return filter_completed_orders(orders).agg(to_date(F.max("created_at"))).first()[0]


def order_totals(orders: Records) -> DataFrame:
    """Aggregate each buyer's counted orders into counts, revenue and first and last order dates."""
    unique_orders = counted(orders.having("user_id")).unique(
        "user_id",
        to_date("created_at").alias("day"),
        to_cents("net_amount").alias("cents"),
        (col("status") == rules.RETURNED).alias("returned"),
        (col("status") == rules.CANCELLED).alias("cancelled"),
    )
    return unique_orders.groupBy("user_id").agg(
        count("*").alias("frequency"),
        amount_sum("cents").alias("total_revenue"),
        amount_mean("cents").alias("avg_order_value"),
        F.max("day").alias("last_order_date"),
        F.min("day").alias("first_order_date"),
        count_if("returned").alias("return_count"),
        count_if("cancelled").alias("cancel_count"),
    )


def user_sessions(events: Records) -> DataFrame:
    """Return the distinct pairs of ``user_id`` and ``session_id``."""
    return (
        events.having("user_id", "session_id")
        .frame.select("user_id", "session_id")
        .distinct()
    )


def event_totals(events: Records, sessions: DataFrame | None = None) -> DataFrame:
    """Aggregate engagement for each user with events. Session counts use ``sessions`` if given."""
    if sessions is None:
        sessions = user_sessions(events)
    event_types = lit(list(rules.EVENT_FEATURES.values()))
    type_index = array_position(event_types, col("event_type")).alias("kind")
    day = to_date("event_ts").alias("day")
    unique_events = events.having("user_id").unique(
        "user_id", day, "duration_sec", type_index
    )
    totals = unique_events.groupBy("user_id").agg(
        count("*").alias("total_events"),
        zeroifnull(F.sum("duration_sec")).alias("total_time_sec"),
        *[
            count_if(col("kind") == index).alias(feature)
            for index, feature in enumerate(rules.EVENT_FEATURES, start=1)
        ],
        F.max("day").alias("last_event_date"),
    )
    session_counts = sessions.groupBy("user_id").agg(count("*").alias("total_sessions"))
    return (
        totals.join(session_counts, "user_id", "left")
        .fillna({"total_sessions": 0})
        .select("user_id", *EVENT_SUMS, "last_event_date")
    )


def user_totals(
    users: Records, order_features: DataFrame, event_features: DataFrame
) -> DataFrame:
    """Return every user with the features that do not depend on the snapshot date."""
    attributes = users.by_key(
        format_month_index(month_index("created_at")).alias("cohort_month"),
        "plan",
        "country",
        "channel",
        "is_active",
        col("lifetime_value").alias("reported_ltv"),
    )
    avg_gap = try_divide(
        datediff("last_order_date", "first_order_date"), col("frequency") - 1
    )
    return (
        attributes.join(order_features, "user_id", "left")
        .join(event_features, "user_id", "left")
        .withColumn(
            "avg_order_gap_days", coalesce(avg_gap, lit(rules.MISSING_DAYS_SENTINEL))
        )
        .fillna(0, [*_ORDER_SUMS, *EVENT_SUMS])
    )


def days_before(snapshot_date: Column, date_column: str) -> Column:
    """Return days from ``date_column`` to the snapshot, or ``MISSING_DAYS_SENTINEL`` if either is null."""
    return coalesce(
        datediff(snapshot_date, date_column), lit(rules.MISSING_DAYS_SENTINEL)
    ).cast("long")


def with_day_counts(totals: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Add each ``DAY_COUNTS`` feature whose source date column is present."""
    as_of_date = lit(snapshot_date).cast("date")
    date_columns = {
        name: column for name, column in DAY_COUNTS.items() if column in totals.columns
    }
    return totals.withColumns(
        {name: days_before(as_of_date, column) for name, column in date_columns.items()}
    )


def with_snapshot_features(totals: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Add snapshot-dependent features to ``user_totals`` output and select the feature columns."""
    return with_day_counts(totals, snapshot_date).select(*FEATURE_COLUMNS)


def build_features(
    users: Records, orders: Records, events: Records, snapshot_date: date | None
) -> DataFrame:
    """Build the feature table with one row per user, including users without orders or events."""
    totals = user_totals(users, order_totals(orders), event_totals(events))
    return with_snapshot_features(totals, snapshot_date)
