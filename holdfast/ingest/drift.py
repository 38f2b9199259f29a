"""Null-rate drift detection.

Catches a source that has stopped populating a column, which row-level validation cannot detect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    sqrt,
    try_divide,
)

from holdfast.ingest.parsing import is_accepted, validate_lines
from holdfast.sources.schemas import Table
from holdfast.sources.tables import Records

# A file has drifted when its deviation from the baseline export meets both thresholds.
DRIFT_Z_THRESHOLD = 4
DRIFT_MIN_PERCENTAGE_POINTS = 5


def detect_empty_value_drift(
    baseline: Records, lines_df: DataFrame, table: Table
) -> DataFrame:
    """Compute the empty-value rate of accepted lines per input file and column, and flag drift.

    ``z_score`` is a two-proportion z-test against the column's rate of null or empty values in
    the baseline export.
    """
    columns = [column for column in table.columns if column != table.key]
    string_cols = {name for name, dtype in baseline.frame.dtypes if dtype == "string"}
    is_empty = {
        c: isnull(nullif(col(c), lit("")) if c in string_cols else c) for c in columns
    }

    flags_df = baseline.unique(
        *[flag.alias(column) for column, flag in is_empty.items()]
    )
    baseline_total, *baseline_empty_counts = flags_df.agg(
        count("*"), *map(count_if, columns)
    ).first()
    empty_counts = array(
        *[count_if(is_accepted() & flag) for flag in is_empty.values()]
    )
    column_stats_df = (
        validate_lines(lines_df, table.schema, table.key)
        .groupBy("file_name")
        .agg(count_if(is_accepted()).alias("accepted"), empty_counts.alias("counts"))
        .where(col("accepted") > 0)
        .select(
            "file_name", "accepted", posexplode("counts").alias("position", "empty")
        )
    )

    row_count = col("accepted")
    empty_count = col("empty")
    baseline_empty_count = get(lit(baseline_empty_counts), "position")
    empty_rate = empty_count / row_count
    baseline_rate = try_divide(baseline_empty_count, lit(baseline_total))
    pooled_rate = (empty_count + baseline_empty_count) / (row_count + baseline_total)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / max(baseline_total, 1))
    )
    z_score = try_divide(empty_rate - baseline_rate, standard_error)
    has_drifted = (F.abs(z_score) >= DRIFT_Z_THRESHOLD) & (
        F.abs(empty_rate - baseline_rate) * 100 >= DRIFT_MIN_PERCENTAGE_POINTS
    )
    return column_stats_df.select(
        lit(table.feed).alias("feed"),
        "file_name",
        get(lit(columns), "position").alias("column_name"),
        row_count,
        empty_rate.alias("empty_share"),
        baseline_rate.alias("usual_share"),
        z_score.alias("z_score"),
        has_drifted.eqNullSafe(True).alias("has_drifted"),
    )
