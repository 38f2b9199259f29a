"""Detect abandoned carts (no order within 24 hours) from two streams that advance independently.

Carts are never joined to individual orders. A cart converts if and only if the user's last order
of that day is at or after the cart event, or their first order of the next day is within 24 hours
of it. These two timestamps per user and day are the only order state stored. Both that state and
the abandoned carts are partitioned by day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, when

from holdfast.functions.clock import DAY, to_micros
from holdfast.functions.exact import floor_div
from holdfast.operators.joins import lookup_join, union_all
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Transaction
from holdfast.sources.totals import combine_with_stored_totals
from holdfast.warehouse.rules import ADD_TO_CART

ABANDONED = "abandoned_carts"
CART_COLUMNS = ("event_id", "user_id", "session_id", "event_ts")

_WAITING = "waiting_carts"
_ORDER_TIMES = "order_times"
_LATEST_ORDER_TIME_KEY = "latest_order_micros"
_USER_DAY, _DAY = ["user_id", "day"], ["day"]


def union_carts_and_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Union add-to-cart events and orders into one stream. Order rows have a null ``event_id``."""
    carts = events.where(col("event_type") == ADD_TO_CART).dropna(
        subset=["user_id", "event_ts"]
    )
    valid_orders = orders.where(col("created_at").isNotNull())
    return union_all(
        carts.select(*CART_COLUMNS, to_micros("event_ts").alias("at")),
        valid_orders.select("user_id", to_micros("created_at").alias("at")),
    ).withColumn("day", floor_div(col("at"), DAY))


def update_carts(tables: Transaction, batch: DataFrame) -> None:
    """Update cart state with a micro-batch from ``union_carts_and_orders``.

    An unconverted cart stays pending until the latest order time across all users passes its
    24-hour window. It is then marked abandoned, but retracted if a late-arriving order converts it.
    """
    batch = materialize(batch.distinct(), tables.spark)
    orders = batch.where(col("event_id").isNull())
    prev_max_order_ts = lit(tables.notes.get(_LATEST_ORDER_TIME_KEY)).cast("long")
    max_order_ts, updated_times = run_concurrently(
        tables.spark,
        lambda: orders.agg(greatest(F.max("at"), prev_max_order_ts)).first()[0],
        lambda: _upsert_order_times(tables, orders),
    )
    tables.notes[_LATEST_ORDER_TIME_KEY] = max_order_ts

    carts = batch.where(col("event_id").isNotNull())
    if tables.has(_WAITING):
        carts = materialize(union_all(tables.read(_WAITING), carts).distinct())
    order_times = tables.read_near(_ORDER_TIMES, carts)
    unconverted = materialize(
        _flag_converted_carts(carts, order_times)
        .where("NOT followed")
        .select(*carts.columns)
    )

    is_expired = (col("at") + DAY < lit(max_order_ts)).eqNullSafe(True)
    abandoned, converted = unconverted.where(is_expired), None
    if tables.has(ABANDONED):
        prev_abandoned = tables.read_near(ABANDONED, updated_times)
        converted = materialize(
            _flag_converted_carts(prev_abandoned, updated_times).where("followed")
        )
    run_concurrently(
        tables.spark,
        lambda: tables.merge(
            ABANDONED, abandoned, ["event_id"], removing=converted, spread_by=_DAY
        ),
        lambda: tables.replace(_WAITING, unconverted.where(~is_expired)),
    )


def _upsert_order_times(tables: Transaction, orders: DataFrame) -> DataFrame:
    """Upsert the order timestamps stored per user and day, and return the affected rows."""
    is_same_day = col("days_back") == 0
    batch_times = (
        orders.where(col("user_id").isNotNull())
        .withColumn("days_back", explode(lit([0, 1])))
        .groupBy("user_id", (col("day") - col("days_back")).alias("day"))
        .agg(
            F.max(when(is_same_day, col("at"))).alias("last_that_day"),
            F.min(when(~is_same_day, col("at"))).alias("first_next_day"),
        )
    )
    combiners = {"last_that_day": F.max, "first_next_day": F.min}
    order_times = combine_with_stored_totals(
        tables, _ORDER_TIMES, batch_times, _USER_DAY, combiners
    )
    return tables.merge(_ORDER_TIMES, order_times, _USER_DAY, spread_by=_DAY)


def _flag_converted_carts(carts: DataFrame, order_times: DataFrame) -> DataFrame:
    """Add a ``followed`` flag that is true if the user ordered within 24 hours after the cart."""
    cart_ts = col("at")
    is_converted = (col("last_that_day") >= cart_ts) | (
        col("first_next_day") <= cart_ts + DAY
    )
    joined = lookup_join(carts, order_times, _USER_DAY, "left")
    return joined.withColumn("followed", is_converted.eqNullSafe(True))
