"""Schema definitions for all input tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """An input table definition. ``key`` identifies a record, which may have exact duplicates.

    A delivery may contain a new version of a record, unless the table is ``immutable``.
    """

    name: str
    key: str
    schema: StructType
    immutable: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def feed(self) -> str:
        """The feed name, such as ``orders``, used as the prefix of related table names."""
        return self.name.removesuffix("_raw")

    @property
    def clean_name(self) -> str:
        return f"{self.feed}_clean"

    @property
    def deliveries_name(self) -> str:
        return f"{self.feed}_csv"

    def without(self, column: str) -> "Table":
        remaining_fields = [field for field in self.schema if field.name != column]
        return replace(self, schema=StructType(remaining_fields))


USERS = Table(
    "users_raw",
    "user_id",
    _schema(
        user_id=_TEXT,
        email=_TEXT,
        name=_TEXT,
        country=_TEXT,
        plan=_TEXT,
        channel=_TEXT,
        age=_BIGINT,
        created_at=_TIMESTAMP,
        last_login_at=_TIMESTAMP,
        is_active=_INT,
        lifetime_value=_DOUBLE,
    ),
)

ORDERS = Table(
    "orders_raw",
    "order_id",
    _schema(
        order_id=_TEXT,
        user_id=_TEXT,
        category=_TEXT,
        status=_TEXT,
        amount=_DOUBLE,
        net_amount=_DOUBLE,
        quantity=_BIGINT,
        discount_pct=_DOUBLE,
        created_at=_TIMESTAMP,
        delivered_at=_TIMESTAMP,
        payment_method=_TEXT,
    ),
)

# Events as the collector records them. Deliveries and the warehouse omit ``received_at``.
COLLECTED_EVENTS = Table(
    "events_raw",
    "event_id",
    _schema(
        event_id=_TEXT,
        user_id=_TEXT,
        event_type=_TEXT,
        session_id=_TEXT,
        platform=_TEXT,
        page=_TEXT,
        event_ts=_TIMESTAMP,
        duration_sec=_DOUBLE,
        received_at=_TIMESTAMP,
    ),
    immutable=True,
)
EVENTS = COLLECTED_EVENTS.without("received_at")
SHOP_TABLES = (USERS, ORDERS, EVENTS)

QUERY_LOG = Table(
    "query_log",
    "query_id",
    _schema(
        query_id=_BIGINT,
        started_at=_TIMESTAMP,
        logged_at=_TIMESTAMP,
        db_name=_TEXT,
        connection_id=_BIGINT,
        fingerprint=_TEXT,
        sql_text=_TEXT,
        table_names=ArrayType(_TEXT),
        latency_ms=_DOUBLE,
        rows_scanned=_BIGINT,
        error_code=_TEXT,
        blocked_by=_BIGINT,
    ),
)
UPLOADED_QUERY_LOG = QUERY_LOG.without("table_names")

CAMPAIGN_CONTACTS = Table(
    "campaign_contacts",
    "contact_id",
    _schema(
        contact_id=_BIGINT,
        user_id=_TEXT,
        action=_TEXT,
        contacted_at=_TIMESTAMP,
        is_holdout=BooleanType(),
    ),
)

# Delivered CSV files, one row per line.
LINES = _schema(file_name=_TEXT, line_no=_BIGINT, line=_TEXT)
HEADER_LINE = 1
