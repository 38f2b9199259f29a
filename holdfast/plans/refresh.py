"""Apply deliveries incrementally to the clean tables and features without rescanning history.

Intermediate aggregates are stored alongside the features: engagement per user, sessions already
counted, counted orders per buyer and day, and completed orders per day. They include unknown
users, whose accounts may arrive later. A corrected order is retracted from its day's totals. The
daily grain is needed because a last order date is not additive and cannot be retracted.

A delivery reads and rewrites only the affected partitions of these tables. For stored events,
only the keys are read, and only once.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from holdfast.functions.clock import to_date
from holdfast.functions.exact import amount_sum, to_decimal_cents
from holdfast.ingest.loading import Loader
from holdfast.operators.joins import union_all, semi_join_changes, anti_join_changes
from holdfast.plans.build import (
    clean_tables_digest,
    features_are_current,
    mark_features_current,
    store_features,
)
from holdfast.session import run_concurrently
from holdfast.sources.schemas import EVENTS, ORDERS, SHOP_TABLES, USERS
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Snapshot, Transaction
from holdfast.sources.tables import Records
from holdfast.sources.totals import combine_with_stored_totals
from holdfast.warehouse import features, rules
from holdfast.warehouse.cleaning import read_clean
from holdfast.warehouse.engagement import add_engagement, sessions_table_name
from holdfast.warehouse.layers import FEATURES

ENGAGEMENT = "user_engagement"
BUYER_DAYS = "buyer_days"
COMPLETED_DAYS = "completed_days"

_TOTALS_SOURCES_KEY = "total_sources"
_USER, _DAY = ["user_id"], ["day"]


def ensure_features(tables: Transaction, data_dir: str) -> None:
    """Create any missing clean tables, and rebuild the totals and features if missing or stale."""
    loaders = [Loader.of_clean(tables, table) for table in SHOP_TABLES]
    run_concurrently(
        tables.spark, *[partial(loader.seed, data_dir) for loader in loaders]
    )
    if tables.notes.get(_TOTALS_SOURCES_KEY) != clean_tables_digest(tables):
        tables.forget(
            ENGAGEMENT, sessions_table_name(ENGAGEMENT), BUYER_DAYS, COMPLETED_DAYS
        )
        orders = read_clean(tables, ORDERS).frame.withColumn("sign", lit(1))
        _add_to_totals(tables, orders, read_clean(tables, EVENTS))
    if not features_are_current(tables):
        order_totals = _order_totals(tables.read(BUYER_DAYS))
        engagement = tables.read(ENGAGEMENT)
        totals = features.user_totals(
            read_clean(tables, USERS), order_totals, engagement
        )
        tables.forget(FEATURES)
        tables.merge(
            FEATURES,
            features.with_snapshot_features(totals, _snapshot_date(tables)),
            _USER,
        )
        mark_features_current(tables)


def apply_deliveries(tables: Transaction, data_dir: str) -> None:
    """Load new files from ``data_dir`` and update the tables created by ``ensure_features``."""
    previous_snapshot = tables.snapshot()
    loaders = [Loader.of_clean(tables, table) for table in SHOP_TABLES]
    user_changes, order_changes, event_changes = run_concurrently(
        tables.spark, *[partial(loader.load_new_files, data_dir) for loader in loaders]
    )
    if features_are_current(tables):
        return

    user_ids = union_all(
        *[
            df.select(_USER)
            for df in (user_changes.added, *order_changes, event_changes.added)
        ]
    )
    new_events = Records(event_changes.added, EVENTS.key, has_copies=False)
    affected_users, previous_snapshot_date, _ = run_concurrently(
        tables.spark,
        lambda: materialize(user_ids.dropna().distinct()),
        lambda: _snapshot_date(previous_snapshot),
        lambda: _add_to_totals(tables, order_changes.signed(), new_events),
    )

    def read_affected_rows(name: str) -> DataFrame:
        return semi_join_changes(
            tables.read_near(name, affected_users), affected_users, _USER
        )

    snapshot_date, accounts, buyer_days, engagement = run_concurrently(
        tables.spark,
        lambda: _snapshot_date(tables),
        *[
            partial(read_affected_rows, name)
            for name in (USERS.clean_name, BUYER_DAYS, ENGAGEMENT)
        ],
    )
    accounts = replace(read_clean(tables, USERS), frame=accounts)
    updated_totals = features.user_totals(
        accounts, _order_totals(buyer_days), engagement
    )
    if snapshot_date == previous_snapshot_date:
        tables.merge(
            FEATURES,
            features.with_snapshot_features(updated_totals, snapshot_date),
            _USER,
        )
        mark_features_current(tables)
    else:
        # A new snapshot date changes both day counts for all users; one features scan updates them.
        all_totals = union_all(
            anti_join_changes(tables.read(FEATURES), affected_users, _USER),
            updated_totals,
        )
        store_features(
            tables, features.with_snapshot_features(all_totals, snapshot_date)
        )


def _add_to_totals(
    tables: Transaction, signed_orders: DataFrame, events: Records
) -> None:
    sign, status = col("sign"), col("status")
    dated_orders = signed_orders.withColumn("day", to_date("created_at"))
    order_count = F.sum(sign).alias("orders")
    completed_deltas = (
        dated_orders.where(status == rules.COMPLETED).groupBy(_DAY).agg(order_count)
    )
    buyer_deltas = (
        dated_orders.where(
            status.isin(*rules.COUNTED_STATUSES) & col("user_id").isNotNull()
        )
        .groupBy(*_USER, *_DAY)
        .agg(
            order_count,
            F.sum(sign * col("net_amount").isNotNull().cast("int")).alias("amounts"),
            F.sum(to_decimal_cents(sign * col("net_amount"))).alias("cents"),
            F.sum(sign * (status == rules.RETURNED).cast("int")).alias("returned"),
            F.sum(sign * (status == rules.CANCELLED).cast("int")).alias("cancelled"),
        )
    )

    def upsert_totals(name: str, deltas: DataFrame, key: list[str]) -> None:
        tables.merge(
            name,
            combine_with_stored_totals(tables, name, deltas, key),
            key,
            spread_by=key[:1],
        )

    run_concurrently(
        tables.spark,
        lambda: upsert_totals(BUYER_DAYS, buyer_deltas, [*_USER, *_DAY]),
        lambda: upsert_totals(COMPLETED_DAYS, completed_deltas, _DAY),
        lambda: add_engagement(tables, ENGAGEMENT, events),
    )
    tables.notes[_TOTALS_SOURCES_KEY] = clean_tables_digest(tables)


def _snapshot_date(tables: Snapshot) -> date | None:
    return tables.read(COMPLETED_DAYS).where("orders > 0").agg(F.max("day")).first()[0]


def _order_totals(buyer_days: DataFrame) -> DataFrame:
    """Compute the equivalent of ``features.order_totals`` from the daily aggregates."""
    return (
        buyer_days.where("orders > 0")
        .groupBy(_USER)
        .agg(
            F.sum("orders").alias("frequency"),
            amount_sum("cents").alias("total_revenue"),
            try_divide(amount_sum("cents"), F.sum("amounts")).alias("avg_order_value"),
            F.max("day").alias("last_order_date"),
            F.min("day").alias("first_order_date"),
            F.sum("returned").alias("return_count"),
            F.sum("cancelled").alias("cancel_count"),
        )
    )
