"""Per-user engagement table, updated incrementally from new events."""

from pyspark.sql import functions as F

from holdfast.sources.store import Transaction
from holdfast.sources.tables import Records
from holdfast.sources.totals import combine_with_stored_totals, insert_if_absent
from holdfast.warehouse.features import event_totals, user_sessions


def sessions_table_name(table_name: str) -> str:
    """Return the name of the table that tracks sessions already counted in ``table_name``."""
    return f"{table_name}_sessions"


def add_engagement(tables: Transaction, table_name: str, new_events: Records) -> None:
    """Add previously uncounted events to the totals. A session is counted only when first seen."""
    sessions = user_sessions(new_events)
    new_sessions = insert_if_absent(
        tables,
        sessions_table_name(table_name),
        sessions,
        sessions.columns,
        ["session_id"],
    )
    deltas = event_totals(new_events, new_sessions)
    totals = combine_with_stored_totals(
        tables, table_name, deltas, ["user_id"], {"last_event_date": F.max}
    )
    tables.merge(table_name, totals, ["user_id"])
