"""Streaming updates from delivered CSV files: daily revenue and returning at-risk customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from holdfast.functions.clock import to_date
from holdfast.functions.exact import from_hundredths, to_decimal_cents
from holdfast.ingest.loading import Loader
from holdfast.operators.joins import lookup_join
from holdfast.sources.schemas import EVENTS, ORDERS
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Transaction
from holdfast.sources.totals import combine_with_stored_totals
from holdfast.streaming.runner import with_line_numbers
from holdfast.warehouse import rules
from holdfast.warehouse.layers import Warehouse

LIVE_ORDERS = "live_orders"
DAILY_REVENUE = "daily_revenue"
LIVE_EVENTS = "live_events"
WATCHLIST = "watchlist"
RETURNING = "returning_customers"

_SIGHTINGS = f"{RETURNING}_sightings"
_USER, _DAY = ["user_id"], ["order_date"]
_DAY_AND_STATUS = ["order_date", "status"]
_CUSTOMER_COLUMNS = ["user_id", "recommended_action", "potential_recovery_value"]


def seed_revenue(tables: Transaction, data_dir: str) -> None:
    """Initialize the orders and daily revenue tables from the raw export, unless already seeded."""
    if not tables.has(DAILY_REVENUE):
        Loader(tables, ORDERS, LIVE_ORDERS).seed(data_dir)
        _add_revenue(tables, tables.read(LIVE_ORDERS).withColumn("sign", lit(1)))


def update_revenue(tables: Transaction, batch: DataFrame) -> None:
    """Merge a batch of order CSV lines. A correction retracts the order from its previous group."""
    changes = Loader(tables, ORDERS, LIVE_ORDERS).load_lines(
        with_line_numbers(tables.spark, batch)
    )
    _add_revenue(tables, changes.signed())


def _add_revenue(tables: Transaction, signed_orders: DataFrame) -> None:
    deltas = signed_orders.groupBy(
        to_date("created_at").alias("order_date"), "status"
    ).agg(
        F.sum("sign").alias("order_count"),
        F.sum(to_decimal_cents(col("sign") * zeroifnull("net_amount"))).alias("cents"),
    )
    totals = materialize(
        combine_with_stored_totals(tables, DAILY_REVENUE, deltas, _DAY_AND_STATUS)
    )
    nonempty_groups = totals.where("order_count > 0").withColumn(
        "net_revenue", from_hundredths("cents")
    )
    tables.merge(
        DAILY_REVENUE, nonempty_groups, _DAY_AND_STATUS, removing=totals, spread_by=_DAY
    )


def seed_watchlist(tables: Transaction, warehouse: Warehouse) -> None:
    """Create the watchlist of at-risk customers and their scoring date, if it does not exist."""
    if not tables.has(WATCHLIST):
        is_at_risk = col("recommended_action").isin(rules.RETAIN_URGENT, rules.WIN_BACK)
        scored_on = lit(warehouse.snapshot_date).cast("date").alias("scored_on")
        watchlist = warehouse.risks.where(is_at_risk).select(
            *_CUSTOMER_COLUMNS, scored_on
        )
        tables.merge(WATCHLIST, watchlist, _USER)


def update_returning(tables: Transaction, batch: DataFrame) -> None:
    """Merge a batch of event CSV lines and update visit totals for watchlist customers.

    Deduplication keeps each event's first line. If that line arrives out of order and replaces
    a later one, visit totals are recomputed for the customer on the replaced line.
    """
    changes = Loader(tables, EVENTS, LIVE_EVENTS).load_lines(
        with_line_numbers(tables.spark, batch)
    )
    added, retracted = (
        materialize(_filter_watchlist_events(tables, events)) for events in changes
    )
    tables.merge(
        _SIGHTINGS, added, [*_USER, "event_id"], removing=retracted, spread_by=_USER
    )
    aggregators = {"first_seen": F.min, "last_seen": F.max}
    totals = combine_with_stored_totals(
        tables, RETURNING, _aggregate_visits(added), _CUSTOMER_COLUMNS, aggregators
    )
    tables.merge(RETURNING, totals, _USER)
    if not retracted.isEmpty():
        affected_users = materialize(retracted.select(_USER).distinct())
        affected_events = lookup_join(
            tables.read_near(_SIGHTINGS, affected_users),
            affected_users,
            _USER,
            "left_semi",
        )
        tables.merge(
            RETURNING,
            _aggregate_visits(affected_events),
            _USER,
            removing=affected_users,
        )


def _filter_watchlist_events(tables: Transaction, events: DataFrame) -> DataFrame:
    """Return watchlist customers' events that occurred after their scoring date."""
    events = events.select("event_id", "user_id", "event_type", "event_ts")
    watchlist_events = lookup_join(events, tables.read_near(WATCHLIST, events), _USER)
    return watchlist_events.where(to_date("event_ts") > col("scored_on"))


def _aggregate_visits(watchlist_events: DataFrame) -> DataFrame:
    return watchlist_events.groupBy(*_CUSTOMER_COLUMNS).agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        count("*").alias("event_count"),
        count_if(col("event_type") == rules.PURCHASE).alias("purchase_events"),
    )
