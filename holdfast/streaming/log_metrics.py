"""Streaming query log monitoring: hourly metrics, sliding windows and slow-query alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, sequence, try_divide, when

from holdfast.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    from_micros,
    hour_start,
    to_micros,
)
from holdfast.functions.exact import floor_div, from_hundredths, to_wide_decimal
from holdfast.monitoring.hourly import has_failed, started_hour, latency_hundredths
from holdfast.monitoring.sketches import (
    estimated_latency,
    latency_sketch,
    merged_sketch,
)
from holdfast.operators.joins import lookup_join, union_all, semi_join_changes
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Snapshot, Transaction
from holdfast.sources.tables import Records
from holdfast.sources.totals import combine_totals, combine_with_stored_totals
from holdfast.streaming.runner import ARRIVAL_MINUTE, insert_new_records

METRICS = "hourly_metrics"
WINDOWS = "sliding_windows"
ALERTS = "slow_query_alerts"

# Aggregation state stored with the metrics so that later batches can update them incrementally.
WORKING_COLUMNS = ("measured", "spent", "sketch")

ALLOWED_LATENESS = 10 * MINUTE
WINDOW_LENGTH, WINDOW_STEP = HOUR, 15 * MINUTE
ALERT_FACTOR = 10
MIN_BASELINE = 5

_BASELINES = f"{ALERTS}_baselines"
_ALERT_INPUT = f"{ALERTS}_seen"
_FINGERPRINT_DAY_KEY = ["fingerprint", "day"]


def select_started_queries(query_log: DataFrame) -> DataFrame:
    """Select queries with a start time, as input for ``update_metrics`` and ``update_windows``."""
    return query_log.where(col("started_at").isNotNull()).select(
        "query_id",
        "logged_at",
        "started_at",
        "db_name",
        has_failed(),
        latency_hundredths(),
    )


def select_measured_queries(query_log: DataFrame) -> DataFrame:
    """Select queries with a fingerprint and latency, as input for ``update_alerts``."""
    return query_log.dropna(subset=["fingerprint", "latency_ms"]).select(
        "query_id", "logged_at", "fingerprint", "latency_ms"
    )


def _insert_new_queries(
    tables: Transaction, table_name: str, batch: DataFrame
) -> DataFrame:
    return insert_new_records(
        tables, table_name, Records(batch, "query_id"), "logged_at"
    ).frame


def _with_avg_latency(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_latency_ms", try_divide(from_hundredths("spent"), "measured")
    )


def update_metrics(tables: Transaction, batch: DataFrame) -> None:
    """Update the hourly metrics with a batch.

    A query logged over ten minutes after the end of its start hour counts only towards
    ``late_count``. Lateness is based on the row's timestamps, not on processing time.
    """
    on_time = to_micros("logged_at") <= (col("hour") + 1) * HOUR + ALLOWED_LATENESS
    latency = when(on_time, col("latency"))
    deltas = (
        _insert_new_queries(tables, f"{METRICS}_seen", batch)
        .select("*", started_hour())
        .groupBy(hour_start("hour").alias("hour_start"))
        .agg(
            count_if(on_time).alias("query_count"),
            count_if(on_time & col("failed")).alias("error_count"),
            count_if(~on_time).alias("late_count"),
            F.count(latency).alias("measured"),
            F.sum(latency).alias("spent"),
            from_hundredths(F.max(latency)).alias("max_latency_ms"),
            latency_sketch(latency).alias("sketch"),
        )
    )
    aggregators = {"max_latency_ms": F.max, "sketch": merged_sketch}
    totals = combine_with_stored_totals(
        tables, METRICS, deltas, ["hour_start"], aggregators
    )
    metrics = _with_avg_latency(totals).select(
        "hour_start",
        "query_count",
        "error_count",
        "late_count",
        "avg_latency_ms",
        "max_latency_ms",
        estimated_latency("sketch", 50),
        estimated_latency("sketch", 95),
        *WORKING_COLUMNS,
    )
    tables.merge(METRICS, metrics, ["hour_start"])


def update_windows(tables: Transaction, batch: DataFrame) -> None:
    """Update each database's sliding windows with a batch.

    Queries are pre-aggregated per slide interval, so only the aggregates are exploded into windows.
    """
    key = ["window_start", "db_name"]
    step_totals = (
        _insert_new_queries(tables, f"{WINDOWS}_seen", batch)
        .groupBy(
            floor_div(to_micros("started_at"), WINDOW_STEP).alias("step"), "db_name"
        )
        .agg(
            F.count("*").alias("query_count"),
            count_if("failed").alias("error_count"),
            F.count("latency").alias("measured"),
            F.sum("latency").alias("spent"),
        )
    )
    window_start_steps = sequence(
        col("step") - (WINDOW_LENGTH // WINDOW_STEP - 1), "step"
    )
    window_deltas = step_totals.withColumn(
        "opening", explode(window_start_steps)
    ).select(
        from_micros(col("opening") * WINDOW_STEP).alias("window_start"),
        *step_totals.columns[1:],
    )
    totals = combine_with_stored_totals(
        tables, WINDOWS, combine_totals([window_deltas], key, {}), key
    )
    tables.merge(WINDOWS, _with_avg_latency(totals), key, spread_by=["window_start"])


def update_alerts(tables: Transaction, batch: DataFrame) -> None:
    """Add alerts for queries that took at least ten times their fingerprint's previous-day mean.

    If late-arriving rows change a baseline, the queries already evaluated against it are
    re-evaluated, and their alerts are inserted, updated or deleted.
    """
    previous_snapshot = tables.snapshot()
    queries = _with_day(_insert_new_queries(tables, _ALERT_INPUT, batch))
    deltas = queries.groupBy("fingerprint", (col("day") + 1).alias("day")).agg(
        F.count("*").alias("baseline_count"), F.sum(latency_hundredths()).alias("spent")
    )
    totals = combine_with_stored_totals(
        tables, _BASELINES, deltas, _FINGERPRINT_DAY_KEY
    )
    changed = tables.merge(_BASELINES, totals, _FINGERPRINT_DAY_KEY, spread_by=["day"])

    affected = (
        _queries_for_baselines(previous_snapshot, changed)
        if previous_snapshot.has(ALERTS)
        else queries.limit(0)
    )
    queries = union_all(queries, affected)
    alerts = _build_latency_alerts(queries, tables.read_near(_BASELINES, queries))
    tables.merge(ALERTS, alerts, ["query_id"], removing=affected, spread_by=["day"])


def _with_day(queries: DataFrame) -> DataFrame:
    return queries.withColumn("day", floor_div(to_micros("logged_at"), DAY))


def _queries_for_baselines(snapshot: Snapshot, baselines: DataFrame) -> DataFrame:
    """Return the stored queries that are evaluated against the given baselines.

    Such queries exist only if they have produced a baseline for the next day, so an in-order
    stream reads no historical queries here.
    """
    next_day = baselines.withColumn("day", col("day") + 1)
    next_day_baselines = semi_join_changes(
        snapshot.read_near(_BASELINES, next_day), next_day, _FINGERPRINT_DAY_KEY
    )
    midnight = col("day") * (DAY // MINUTE)
    minutes = explode(sequence(midnight - DAY // MINUTE, midnight - 1)).alias(
        ARRIVAL_MINUTE
    )
    candidates = snapshot.read_near(
        _ALERT_INPUT, next_day_baselines.select("day").distinct().select(minutes)
    )
    return materialize(
        lookup_join(_with_day(candidates), baselines, _FINGERPRINT_DAY_KEY, "left_semi")
    )


def _build_latency_alerts(queries: DataFrame, baselines: DataFrame) -> DataFrame:
    count = col("baseline_count")
    total_latency = col("spent")
    return (
        lookup_join(
            queries,
            baselines.where((count >= MIN_BASELINE) & (total_latency > 0)),
            _FINGERPRINT_DAY_KEY,
        )
        .where(
            to_wide_decimal(latency_hundredths()) * count
            >= total_latency * ALERT_FACTOR
        )
        .select(
            "query_id",
            "logged_at",
            "fingerprint",
            "latency_ms",
            count,
            (from_hundredths(total_latency) / count).alias("baseline_avg_ms"),
            "day",
        )
    )
