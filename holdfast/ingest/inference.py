"""Schema inference for CSV datasets.

Spark's built-in inference falls back to string for an entire column on a single bad value. This
module picks a type if nearly all values parse as that type, and reports the match counts.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from holdfast.functions.csv_fields import parse_field, split_fields
from holdfast.ingest.parsing import (
    ORIGIN_COLUMNS,
    is_accepted,
    validate_lines,
    rejected_lines,
)
from holdfast.sources.schemas import HEADER_LINE
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Transaction
from holdfast.sources.tables import small_table

MIN_TYPE_MATCH_PERCENT = 95

# Candidate types in order of preference, each with the name of its match-count column.
_CANDIDATE_TYPES = {
    "bigint": ("integer_count", LongType()),
    "double": ("double_count", DoubleType()),
    "timestamp": ("timestamp_count", TimestampNTZType()),
}


def find_header(lines_df: DataFrame) -> list[str | None]:
    """Return the column names from the first file with a validly quoted header, or an empty list."""
    headers_df = lines_df.where(col("line_no") == HEADER_LINE).withColumn(
        "names", split_fields("line")
    )
    first_header = (
        headers_df.where(col("names").isNotNull()).orderBy("file_name").first()
    )
    return [name or None for name in first_header.names] if first_header else []


def profile_columns(lines_df: DataFrame) -> DataFrame:
    """Return each column's null and value counts, match count per type, and inferred type."""
    column_names = find_header(lines_df)
    columns_df = small_table(
        lines_df.sparkSession,
        list(enumerate(column_names, start=1)),
        "position int, column_name string",
    )
    values_df = (
        lines_df.where(col("line_no") != HEADER_LINE)
        .select(split_fields("line").alias("fields"))
        .select(
            posexplode(when(array_size("fields") == len(column_names), col("fields")))
        )
        .select((col("pos") + 1).alias("position"), col("col").alias("value"))
    )
    value = col("value")
    # Numbers and timestamps start with "-" or a digit, so most strings can skip regex matching.
    may_be_parseable = (value >= "-") & (value < ":")
    counts_df = values_df.groupBy("position").agg(
        count_if(value == "").alias("null_count"),
        count_if(value != "").alias("value_count"),
        *[
            count(when(may_be_parseable, parse_field(value, data_type))).alias(
                count_col
            )
            for count_col, data_type in _CANDIDATE_TYPES.values()
        ],
    )
    match_threshold = greatest(col("value_count") * MIN_TYPE_MATCH_PERCENT, lit(1))
    matching_types = [
        when(col(count_col) * 100 >= match_threshold, name)
        for name, (count_col, _) in _CANDIDATE_TYPES.items()
    ]
    return (
        columns_df.join(counts_df, "position", "left")
        .fillna(0)
        .withColumn("inferred_type", coalesce(*matching_types, lit("string")))
    )


def load_inferred(txn: Transaction, table_name: str, lines_df: DataFrame) -> DataFrame:
    """Overwrite ``table_name`` with lines that match the inferred schema, and quarantine the rest.

    No primary key is assumed, so rows are not deduplicated. Returns a one-row load summary.
    """
    profile = sorted(profile_columns(lines_df).collect())
    types_by_name = {
        name: data_type for name, (_, data_type) in _CANDIDATE_TYPES.items()
    }
    schema = StructType()
    for column, column_name in zip(
        profile, _sanitize_column_names(profile), strict=True
    ):
        schema.add(column_name, types_by_name.get(column.inferred_type, StringType()))

    validated_df = materialize(validate_lines(lines_df, schema))
    txn.replace(
        table_name,
        validated_df.where(is_accepted()).select(*schema.names, *ORIGIN_COLUMNS),
    )
    txn.replace(f"{table_name}_quarantine", rejected_lines(validated_df))
    schema_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    return validated_df.agg(
        lit(table_name).alias("dataset"),
        lit(schema_ddl).alias("inferred_schema"),
        count_if(is_accepted()).alias("loaded_rows"),
        count("reason").alias("rejected_lines"),
    )


def _sanitize_column_names(profile: Sequence[Row]) -> list[str]:
    """Convert header names to unique column names of lowercase letters, digits and underscores."""
    used_names = [*ORIGIN_COLUMNS, "line", "reason"]
    for column in profile:
        name = (
            re.sub(r"\W+", "_", (column.column_name or "").lower()).strip("_")
            or "column"
        )
        while name in used_names:
            name = f"{name}_{column.position}"
        used_names.append(name)
    return used_names[len(used_names) - len(profile) :]
