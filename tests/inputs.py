"""Builders for small test input tables. All users, addresses and SQL statements are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.schemas import (
    CAMPAIGN_CONTACTS,
    COLLECTED_EVENTS,
    LINES,
    ORDERS,
    QUERY_LOG,
    USERS,
    Table,
)

SCHEMAS = {
    **{
        table.name: table.schema
        for table in (USERS, ORDERS, COLLECTED_EVENTS, QUERY_LOG)
    },
    CAMPAIGN_CONTACTS.name: CAMPAIGN_CONTACTS.schema,
    **dict.fromkeys(("users_csv", "orders_csv", "events_csv"), LINES),
}

parse_timestamp = datetime.fromisoformat


def user(user_id: str, **values) -> dict:
    return {"user_id": user_id, "created_at": parse_timestamp("2024-01-01"), **values}


def order(
    order_id: str, user_id: str | None, ts: str | None, amount=10.0, **values
) -> dict:
    row = {
        "order_id": order_id,
        "user_id": user_id,
        "created_at": ts and parse_timestamp(ts),
    }
    return {**row, "net_amount": amount, "status": "completed", **values}


def event(
    event_id: str, user_id: str | None, ts: str | None, kind="page_view", **values
) -> dict:
    row = {
        "event_id": event_id,
        "user_id": user_id,
        "event_ts": ts and parse_timestamp(ts),
    }
    return {
        **row,
        "event_type": kind,
        "received_at": parse_timestamp(ts or "2025-01-01"),
        **values,
    }


def make_query_row(
    query_id: int, started_at: datetime | None, latency_ms=1.0, **values
) -> dict:
    row = {"query_id": query_id, "started_at": started_at, "latency_ms": latency_ms}
    logged_at = started_at or parse_timestamp("2025-06-01")
    return {
        **row,
        "logged_at": logged_at,
        "db_name": "shop",
        "fingerprint": "f",
        **values,
    }


def format_csv_line(row: Mapping, table: Table) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    return ",".join(format_field(row.get(column)) for column in table.columns)


def make_csv_file_rows(
    file_name: str, table: Table, records: Iterable[Mapping | str]
) -> list[dict]:
    """Build one row per line of a CSV file, including the header.

    String records are used verbatim; mappings are formatted as CSV.
    """
    lines = [
        record if isinstance(record, str) else format_csv_line(record, table)
        for record in records
    ]
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate([",".join(table.columns), *lines], start=1)
    ]


def write_rows(path: Path, schema: StructType, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_rows(
            folder / f"{name}.parquet" / "part-000.parquet",
            schema,
            tables.get(name, []),
        )
    return str(folder)


def add_input_file(folder: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    """Append a new Parquet part file to an input table."""
    table_dir = Path(folder, f"{name}.parquet")
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*.parquet'))):03}.parquet",
        SCHEMAS[name],
        rows,
    )


def write_csv_files(
    folder: Path, rows: Sequence[Mapping], line_sep: str = "\n"
) -> None:
    """Write rows from ``make_csv_file_rows`` to one CSV file per ``file_name``."""
    folder.mkdir(parents=True, exist_ok=True)
    for file_name in {row["file_name"] for row in rows}:
        lines = [
            row["line"] + line_sep for row in rows if row["file_name"] == file_name
        ]
        (folder / file_name).write_bytes("".join(lines).encode())
