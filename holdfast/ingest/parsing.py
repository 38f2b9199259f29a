"""Line-by-line validation of delivered CSV files against a declared schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from holdfast.functions.csv_fields import parse_field, split_fields
from holdfast.sources.schemas import HEADER_LINE, Table

# Rejection reasons: invalid quoting or field count, an empty key, an unparseable value.
REJECTION_REASONS = BAD_SHAPE, MISSING_KEY, BAD_VALUE = (
    "bad_shape",
    "missing_key",
    "bad_value",
)

# Row lineage. File names sort in delivery order, so these columns also order a record's versions.
ORIGIN_COLUMNS = ("file_name", "line_no")


def validate_lines(
    lines: DataFrame, schema: StructType, key: str | None = None
) -> DataFrame:
    """Parse each data line into typed columns, with its origin and a ``reason`` if rejected.

    The raw text is kept in ``line`` for rejected lines only.
    """
    raw_fields = {
        field.name: get("_fields", index) for index, field in enumerate(schema)
    }
    parse_failures = [
        (raw_fields[field.name] != "") & col(field.name).isNull()
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    reason = (
        when(~array_size("_fields").eqNullSafe(len(raw_fields)), BAD_SHAPE)
        .when(isnull(key) if key else lit(False), MISSING_KEY)
        .when(reduce(operator.or_, parse_failures, lit(False)), BAD_VALUE)
    )
    typed_columns = {
        field.name: parse_field(raw_fields[field.name], field.dataType)
        for field in schema
    }
    rejected_text = when(~is_accepted(), col("line")).alias("line")
    return (
        lines.where(col("line_no") != HEADER_LINE)
        .withColumn("_fields", split_fields("line"))
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .select(*schema.names, *ORIGIN_COLUMNS, "reason", rejected_text)
    )


def is_accepted() -> Column:
    return col("reason").isNull()


def rejected_lines(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the raw rejected lines with their origin and rejection reason, for quarantine."""
    return validated_df.where(col("reason").isNotNull()).select(
        *extra_columns, *ORIGIN_COLUMNS, "line", "reason"
    )


def deduplicate_accepted_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the last accepted row per key in delivery order, or the first for immutable tables."""
    agg_func = min_by if table.immutable else max_by
    values = struct(
        *[column for column in table.columns if column != table.key], *ORIGIN_COLUMNS
    )
    return (
        validated_df.where(is_accepted())
        .groupBy(table.key)
        .agg(agg_func(values, struct(*ORIGIN_COLUMNS)).alias("winner"))
        .select(table.key, "winner.*")
    )


def count_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count lines by outcome and distinct accepted ``key`` values, per ``feed`` and file.

    The input may include header rows, so that files with no data lines are still reported.
    """
    is_data = col("line_no") != HEADER_LINE
    return validated_df.groupBy("feed", "file_name").agg(
        count_if(is_data).alias("data_lines"),
        *[
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ],
        count_if(is_data & is_accepted()).alias("accepted"),
        count_distinct(when(is_accepted(), col("key"))).alias("distinct_keys"),
    )
