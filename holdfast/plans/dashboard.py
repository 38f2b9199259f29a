"""Refresh all tables behind the monitoring dashboard."""

from pyspark.sql import DataFrame

from holdfast.monitoring import anomalies, bottlenecks, hourly
from holdfast.session import run_concurrently
from holdfast.sources.store import Store, Transaction
from holdfast.sources.tables import Records

OVERVIEW = "daily_overview"


def refresh_dashboard(store: Store, query_log: Records) -> DataFrame:
    """Replace the dashboard's tables in one commit, and return the daily overview.

    The deduplicated log is written to Parquet first, so an upload is parsed and deduplicated
    only once and each downstream table reads only the columns it needs.
    """
    with store.transaction() as tables:
        stored_log = Records(
            tables.replace("queries", query_log.unique()),
            query_log.key,
            has_copies=False,
        )
        run_concurrently(
            store.spark,
            lambda: _store_volume(tables, stored_log),
            lambda: _store_latency(tables, stored_log),
            lambda: _store_slow_queries(tables, stored_log),
            lambda: tables.replace(
                "error_rate_hourly", hourly.hourly_errors(stored_log)
            ),
            lambda: tables.replace(
                "slowest_per_fingerprint", bottlenecks.slowest_runs(stored_log)
            ),
            lambda: tables.replace(
                "bottleneck_share", bottlenecks.rank_by_total_latency(stored_log)
            ),
        )
    return tables.read(OVERVIEW)


def _store_volume(tables: Transaction, query_log: Records) -> None:
    volume = tables.replace("query_volume_hourly", hourly.hourly_volume(query_log))
    tables.replace("volume_anomalies", anomalies.detect_volume_anomalies(volume))


def _store_latency(tables: Transaction, query_log: Records) -> None:
    latency = tables.replace("latency_stats_hourly", hourly.hourly_latency(query_log))
    tables.replace("latency_anomalies", anomalies.detect_latency_anomalies(latency))


def _store_slow_queries(tables: Transaction, query_log: Records) -> None:
    threshold = bottlenecks.slow_threshold(query_log)
    run_concurrently(
        tables.spark,
        lambda: tables.replace(
            "slow_queries", bottlenecks.list_slow_queries(query_log, threshold)
        ),
        lambda: tables.replace(OVERVIEW, hourly.daily_overview(query_log, threshold)),
    )
