"""Entry points for the streaming jobs.

Each job resumes from its checkpoint in ``output_dir``, processes the files that have arrived since
the last run, and returns the current state of its output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.schemas import COLLECTED_EVENTS, EVENTS, ORDERS, QUERY_LOG
from holdfast.sources.store import Store, Transaction
from holdfast.sources.tables import small_table
from holdfast.streaming import alerts, carts, deliveries, events, log_metrics
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_deliveries,
    stream_table,
)
from holdfast.warehouse.layers import Warehouse


def stream_query_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly volume, error and latency metrics, allowing ten minutes for late rows."""
    source = log_metrics.select_started_queries(
        stream_table(spark, data_dir, QUERY_LOG, pace)
    )
    store = Store(spark, output_dir)
    metrics = _stream_to_table(
        store, log_metrics.METRICS, source, log_metrics.update_metrics, pace
    )
    return metrics.drop(*log_metrics.WORKING_COLUMNS)


def stream_query_sliding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-database load and error metrics in one-hour windows sliding every 15 minutes."""
    source = log_metrics.select_started_queries(
        stream_table(spark, data_dir, QUERY_LOG, pace)
    )
    store = Store(spark, output_dir)
    metrics = _stream_to_table(
        store, log_metrics.WINDOWS, source, log_metrics.update_windows, pace
    )
    return metrics.drop(*log_metrics.WORKING_COLUMNS)


def stream_slow_query_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on queries that take at least ten times their fingerprint's previous-day mean."""
    source = log_metrics.select_measured_queries(
        stream_table(spark, data_dir, QUERY_LOG, pace)
    )
    store = Store(spark, output_dir)
    return _stream_to_table(
        store, log_metrics.ALERTS, source, log_metrics.update_alerts, pace
    ).drop("day")


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit a final alert for each closed one-hour window in which a database had too many errors.

    Queries that arrived too late for all of their windows are stored in ``error_alerts_late``.
    """
    source = alerts.select_query_outcomes(
        stream_table(spark, data_dir, QUERY_LOG, pace)
    )
    store = Store(spark, output_dir)
    return _stream_to_table(
        store, alerts.ERROR_ALERTS, source, alerts.update_error_alerts, pace
    )


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and store the event stream, regardless of how far apart duplicates arrive."""
    source = stream_table(spark, data_dir, COLLECTED_EVENTS, pace)
    landed = _stream_to_table(
        Store(spark, output_dir), events.LANDED, source, events.land_events, pace
    )
    return landed.select(*COLLECTED_EVENTS.columns)


def stream_event_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-user engagement features from the event stream."""
    source = events.select_attributed_events(
        stream_table(spark, data_dir, COLLECTED_EVENTS, pace)
    )
    store = Store(spark, output_dir)
    return _stream_to_table(
        store, events.ACTIVITY, source, events.update_activity, pace
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize events that have no session ID, using inactivity gaps."""
    source = events.select_sessionless_events(
        stream_table(spark, data_dir, COLLECTED_EVENTS, pace)
    )
    store = Store(spark, output_dir)
    sessions = _stream_to_table(
        store, events.SESSIONS, source, events.update_sessions, pace
    )
    return sessions.drop(*events.SPAN)


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag cart events that are not followed by an order from the same user within 24 hours."""
    source = carts.union_carts_and_orders(
        stream_table(spark, data_dir, EVENTS, pace),
        stream_table(spark, data_dir, ORDERS, pace),
    )
    store = Store(spark, output_dir)
    abandoned = _stream_to_table(
        store, carts.ABANDONED, source, carts.update_carts, pace
    )
    return abandoned.select(*carts.CART_COLUMNS)


def stream_order_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest order files as they arrive and maintain daily revenue by status."""
    store = Store(spark, output_dir)
    with store.transaction() as tables:
        deliveries.seed_revenue(tables, data_dir)
    source = stream_deliveries(spark, data_dir, ORDERS, pace)
    totals = _stream_to_table(
        store, deliveries.DAILY_REVENUE, source, deliveries.update_revenue, pace
    )
    return totals.drop("cents")


def stream_at_risk_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track urgent-retention and win-back customers who have been active since they were scored."""
    store = Store(spark, output_dir)
    with store.transaction() as tables:
        deliveries.seed_watchlist(tables, Warehouse.open(spark, data_dir))
    source = stream_deliveries(spark, data_dir, EVENTS, pace)
    return _stream_to_table(
        store, deliveries.RETURNING, source, deliveries.update_returning, pace
    )


def _stream_to_table(
    store: Store,
    table: str,
    source: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    pace: TriggerConfig,
) -> DataFrame:
    run_stream(store, table, source, apply_batch, pace)
    with store.transaction() as tables:
        if not tables.has(table):
            # No files have arrived yet, so apply an empty batch to create the table.
            apply_batch(tables, small_table(store.spark, [], source.schema.toDDL()))
    return tables.read(table)
