"""Strict parsing and serialization of individual CSV lines.

Spark's CSV reader repairs stray quotes and accepts ``1e3`` or ``2025-1-5``, and its writer
rewrites embedded line breaks when the line separator is CRLF. Ingestion must reject such input
and exports must preserve line breaks, so both use these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A field is either double-quoted, with inner quotes doubled, or contains no commas or quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_WELL_QUOTED_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"

# Accepted value formats. Year 0000 is rejected because it is not a valid calendar year.
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DOUBLE_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 40


def is_well_quoted(line: Column) -> Column:
    return line.rlike(_WELL_QUOTED_PATTERN)


def split_fields(line_col: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = col(line_col)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_quoted(line), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid."""
    match data_type:
        case StringType():
            return when(field != "", field)
        case IntegerType() | LongType():
            return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
        case DoubleType():
            number = field.try_cast(data_type)
            return when(
                field.rlike(_DOUBLE_PATTERN) & (F.abs(number) < float("inf")), number
            )
        case TimestampNTZType():
            return when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast(data_type))
    raise TypeError(f"CSV fields cannot hold {data_type.simpleString()}")


def join_fields(schema: StructType) -> Column:
    """Serialize the ``schema`` columns as a CSV line. Nulls and empty strings give empty fields."""
    return concat_ws(
        ",", *[coalesce(_format_field(field), lit("")) for field in schema]
    )


def _format_field(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, DoubleType):
        return call_function("format_number", value, lit(_PLAIN_NUMBER_FORMAT))
    if not isinstance(field.dataType, StringType):
        return value.cast("string")
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[",\r\n]|\A\s|\s\z'), quoted).otherwise(value)
