"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) columns.

``date_trunc``, ``unix_micros`` and ``date_format`` interpret these timestamps in the session time
zone, which shifts times that fall in a DST gap. These helpers do not depend on that time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, hour, lit, lpad, unix_date

from holdfast.functions.exact import as_column, div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are converted to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp_col: str) -> Column:
    """Convert to epoch microseconds, the same unit as this module's duration constants."""
    return div(col(timestamp_col) - moment(_EPOCH), expr(_MICROSECOND))


def from_micros(epoch_micros: Column | str) -> Column:
    return moment(_EPOCH) + expr(_MICROSECOND) * as_column(epoch_micros)


def to_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def hour_index(timestamp: Column | str) -> Column:
    """Return wall-clock hours since the epoch, so consecutive hours have consecutive indices."""
    return unix_date(to_date(timestamp)).cast("long") * 24 + hour(timestamp)


def hour_start(index: Column | str) -> Column:
    return from_micros(as_column(index) * HOUR)


def month_index(timestamp: Column | str) -> Column:
    """Return calendar months since year 0, so consecutive months have consecutive indices."""
    day = to_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def format_month_index(index: Column | str) -> Column:
    """Format a month index as YYYY-MM."""
    months = as_column(index)
    year = div(months, 12).cast("string")
    month = (months % 12 + 1).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))
