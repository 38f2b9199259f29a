"""Event stream processing: deduplication, per-user engagement and sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from holdfast.functions.clock import MINUTE, from_micros, to_micros
from holdfast.operators.joins import union_all
from holdfast.operators.runs import aggregate_into_intervals, merge_runs
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Transaction
from holdfast.sources.tables import Records
from holdfast.streaming.runner import insert_new_records
from holdfast.warehouse.engagement import add_engagement

LANDED = "landed_events"
ACTIVITY = "event_activity"
SESSIONS = "rebuilt_sessions"

SESSION_GAP = 30 * MINUTE

# Session boundaries in microseconds, used by later batches to look up stored sessions.
SPAN = ("start", "end")


def land_events(tables: Transaction, batch: DataFrame, name: str = LANDED) -> Records:
    """Insert and return the events in the batch that are not already stored."""
    return insert_new_records(tables, name, Records(batch, "event_id"), "received_at")


def select_attributed_events(events: DataFrame) -> DataFrame:
    """Select events that have a user ID, as input for ``update_activity``."""
    return events.where(col("user_id").isNotNull()).drop("platform", "page")


def update_activity(tables: Transaction, batch: DataFrame) -> None:
    """Update per-user engagement totals with the new events in a batch."""
    add_engagement(tables, ACTIVITY, land_events(tables, batch, f"{ACTIVITY}_seen"))


def select_sessionless_events(events: DataFrame) -> DataFrame:
    """Select events with a user and timestamp but no session ID, for ``update_sessions``."""
    return (
        events.where(col("session_id").isNull())
        .dropna(subset=["user_id", "event_ts"])
        .select("event_id", "received_at", "user_id", "event_ts", "duration_sec")
    )


def update_sessions(tables: Transaction, batch: DataFrame) -> None:
    """Create, extend or merge sessions from a batch. A gap of over 30 minutes ends a session.

    Events are pre-aggregated into 30-minute intervals, so the number of rows sorted per user is
    bounded by the time range regardless of event volume.
    """
    user_key = ["user_id"]
    sum_columns = ["event_count", "total_time_sec"]
    new_events = land_events(tables, batch, f"{SESSIONS}_seen").frame.select(
        "user_id",
        to_micros("event_ts").alias("at"),
        lit(1).alias("event_count"),
        zeroifnull("duration_sec").alias("total_time_sec"),
    )
    intervals = aggregate_into_intervals(
        new_events, user_key, "at", SESSION_GAP, sum_columns
    )
    reopened = None
    if tables.has(SESSIONS):
        lookup_ranges = new_events.groupBy("user_id").agg(
            (F.min("at") - SESSION_GAP).alias("from"),
            (F.max("at") + SESSION_GAP).alias("to"),
        )
        overlaps_range = (col("end") >= col("from")) & (col("start") <= col("to"))
        stored_sessions = tables.read_near(SESSIONS, new_events).join(
            lookup_ranges, user_key
        )
        reopened = materialize(
            stored_sessions.where(overlaps_range).select(*intervals.columns)
        )
        intervals = union_all(intervals, reopened)
    sessions = merge_runs(intervals, user_key, SESSION_GAP, sum_columns).select(
        "user_id",
        *[from_micros(bound).alias(f"session_{bound}") for bound in SPAN],
        *sum_columns,
        *SPAN,
    )
    tables.merge(
        SESSIONS, sessions, ["user_id", "start"], removing=reopened, spread_by=user_key
    )
