"""Reconciliation of orders against tracked purchase events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from holdfast.functions.clock import MINUTE, SECOND, to_micros
from holdfast.operators.nearest import nearest_join
from holdfast.sources.tables import Records
from holdfast.warehouse.features import counted
from holdfast.warehouse.rules import PURCHASE

MATCH_TOLERANCE = 10 * MINUTE


def match_orders_to_events(orders: Records, events: Records) -> DataFrame:
    """Left-join each counted order to its user's nearest purchase event within the tolerance.

    Ties are broken by earliest event, then lowest event id. One event may match multiple orders.
    """
    counted_orders = counted(orders).with_columns(at=to_micros("created_at"))
    purchases_df = (
        events.having("user_id", "event_ts")
        .frame.where(col("event_type") == PURCHASE)
        .groupBy("user_id", to_micros("event_ts").alias("at"))
        .agg(F.min(struct("event_id", "session_id", "platform")).alias("event"))
    )
    matched_df = nearest_join(
        counted_orders.unique("user_id", "at"),
        purchases_df,
        "user_id",
        "at",
        MATCH_TOLERANCE,
        counted_orders.frame,
    )
    offset_sec = (col("match.at") - col("at")) / SECOND
    return matched_df.select(
        "order_id", "user_id", "match.event.*", offset_sec.alias("offset_sec")
    )
