"""Database error-rate alerts, emitted once when their window closes and never updated.

An alert cannot be retracted, so this stream accepts extra latency to emit only final results. It
uses the collector's timestamp as event time, and a window closes once a query is logged ten
minutes past its end. The watermark advances within a batch, not just after it, so state holds only
the last 70 minutes of queries regardless of backlog size. A late query counts toward any of its
windows that are still open, or is written to a separate table if all have closed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence

from holdfast.functions.clock import HOUR, MINUTE, from_micros, to_micros
from holdfast.functions.exact import floor_div
from holdfast.monitoring.anomalies import BAD_HOUR_QUERIES_PER_ERROR
from holdfast.monitoring.hourly import has_failed
from holdfast.operators.joins import union_all, anti_join_changes
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Transaction

ERROR_ALERTS = "error_alerts"
OPEN_QUERIES = f"{ERROR_ALERTS}_open"
LATE_QUERIES = f"{ERROR_ALERTS}_late"

WINDOW_LENGTH, WINDOW_STEP = HOUR, 15 * MINUTE
ALLOWED_LATENESS = 10 * MINUTE
MIN_ERRORS = 3

# Steps are indexed from the Unix epoch. A sliding window is identified by its first step.
_STEPS_PER_WINDOW = WINDOW_LENGTH // WINDOW_STEP
_FIRST_OPEN_WINDOW_KEY = "first_open_window"
_MIN_SENTINEL = -(2**62)


def select_query_outcomes(query_log: DataFrame) -> DataFrame:
    """Project the query log to the columns required by ``update_error_alerts``."""
    step = floor_div(to_micros("logged_at"), WINDOW_STEP).alias("step")
    return query_log.select("query_id", "db_name", has_failed(), "logged_at", step)


def update_error_alerts(tables: Transaction, batch: DataFrame) -> None:
    """Alert on newly closed windows with at least ``MIN_ERRORS`` errors and a 10% error rate."""
    prev_first_open = tables.notes.get(_FIRST_OPEN_WINDOW_KEY, _MIN_SENTINEL)
    pending = tables.read(OPEN_QUERIES) if tables.has(OPEN_QUERIES) else batch.limit(0)
    incoming = materialize(
        anti_join_changes(batch.distinct(), pending, ["query_id"]), tables.spark
    )
    max_ts = incoming.agg(F.max(to_micros("logged_at"))).first()[0]
    watermark_step = (
        _MIN_SENTINEL if max_ts is None else (max_ts - ALLOWED_LATENESS) // WINDOW_STEP
    )
    first_open = tables.notes[_FIRST_OPEN_WINDOW_KEY] = max(
        prev_first_open, watermark_step - _STEPS_PER_WINDOW + 1
    )

    queries = union_all(incoming, pending)
    step = col("step")
    alerts = _build_error_alerts(queries, prev_first_open, first_open - 1)
    late_queries = incoming.where(step < prev_first_open)
    run_concurrently(
        tables.spark,
        lambda: tables.merge(ERROR_ALERTS, alerts, ["window_start", "db_name"]),
        lambda: tables.merge(
            LATE_QUERIES, late_queries, ["query_id"], spread_by=["step"]
        ),
        lambda: tables.replace(OPEN_QUERIES, queries.where(step >= first_open)),
    )


def _build_error_alerts(
    queries: DataFrame, first_window: int, last_window: int
) -> DataFrame:
    errors = col("error_count")
    total = col("query_count")
    return (
        queries.groupBy("step", "db_name")
        .agg(count("*").alias("queries"), count_if("failed").alias("errors"))
        .withColumn(
            "window", explode(sequence(col("step") - (_STEPS_PER_WINDOW - 1), "step"))
        )
        .where(col("window").between(first_window, last_window))
        .groupBy(
            from_micros(col("window") * WINDOW_STEP).alias("window_start"), "db_name"
        )
        .agg(
            F.sum("queries").alias("query_count"), F.sum("errors").alias("error_count")
        )
        .where((errors >= MIN_ERRORS) & (errors * BAD_HOUR_QUERIES_PER_ERROR >= total))
        .withColumn("error_rate", errors / total)
    )
