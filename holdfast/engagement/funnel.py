"""Ordered session funnel: page view, then add to cart, then purchase.

Events are never sorted or collected per session, so an unbounded session is as cheap as any other.
A session converts if a cart event falls between its first view and its last purchase. The first
and last cart events nearly always determine this; only ambiguous sessions need a second pass over
their cart events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide, when

from holdfast.functions.clock import month_index, format_month_index
from holdfast.operators.joins import lookup_join, union_all
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records
from holdfast.warehouse.rules import ADD_TO_CART, PAGE_VIEW, PURCHASE

_GROUP_COLUMNS = ("month", "platform")


def compute_funnel(events: Records) -> DataFrame:
    """Count sessions reaching each funnel step, by the month and platform of their first event."""
    events_df = events.having("session_id", "event_ts").frame
    counts_df = materialize(_count_sessions(events_df))

    ambiguous_df = counts_df.where(col("undecided").isNotNull()).select(
        *_GROUP_COLUMNS, "undecided.*"
    )
    carts_df = events_df.where(col("event_type") == ADD_TO_CART).select(
        "session_id", "event_ts"
    )
    converted_df = (
        lookup_join(carts_df, ambiguous_df, ["session_id"])
        .where(_is_between_view_and_purchase("event_ts"))
        .select(*_GROUP_COLUMNS, "session_id", lit(1).alias("purchased_count"))
        .distinct()
    )

    step_cols = ("session_count", "viewed_count", "carted_count", "purchased_count")
    return (
        union_all(counts_df, converted_df)
        .groupBy(format_month_index("month").alias("session_month"), "platform")
        .agg(*[F.sum(step).alias(step) for step in step_cols])
        .withColumn("conversion_rate", try_divide("purchased_count", "viewed_count"))
    )


def _is_between_view_and_purchase(cart_ts_col: str) -> Column:
    return col(cart_ts_col).between(col("first_view"), col("last_purchase"))


def _count_sessions(events_df: DataFrame) -> DataFrame:
    """Return funnel counts per group, with a separate ``undecided`` row per ambiguous session."""

    def get_event_ts(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_ts"))

    sessions_df = events_df.groupBy("session_id").agg(
        F.min(struct("event_ts", "event_id", "platform")).alias("first"),
        F.min(get_event_ts(PAGE_VIEW)).alias("first_view"),
        F.min(get_event_ts(ADD_TO_CART)).alias("first_cart"),
        F.max(get_event_ts(ADD_TO_CART)).alias("last_cart"),
        F.max(get_event_ts(PURCHASE)).alias("last_purchase"),
    )
    is_ambiguous = (
        (col("first_cart") < col("first_view"))
        & (col("first_view") <= col("last_purchase"))
        & (col("last_purchase") < col("last_cart"))
    )
    session_bounds = struct("session_id", "first_view", "last_purchase")
    is_converted = _is_between_view_and_purchase(
        "first_cart"
    ) | _is_between_view_and_purchase("last_cart")
    return sessions_df.groupBy(
        month_index("first.event_ts").alias("month"),
        col("first.platform").alias("platform"),
        when(is_ambiguous, session_bounds).alias("undecided"),
    ).agg(
        count("*").alias("session_count"),
        count("first_view").alias("viewed_count"),
        count_if(col("last_cart") >= col("first_view")).alias("carted_count"),
        count_if(is_converted).alias("purchased_count"),
    )
