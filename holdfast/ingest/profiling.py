"""Column profiling for datasets with an unknown schema: nulls, distinct counts, range and mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from holdfast.functions.exact import div
from holdfast.operators.running import with_running_totals
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import small_table

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def profile_values(df: DataFrame) -> DataFrame:
    """Return one profile row per column of an all-string DataFrame, treating empty strings as null.

    Columns containing only decimal numbers are compared numerically and report min, median and
    max. Other columns report their most frequent value, with ties broken by the smallest value.
    The input is scanned once and reduced to value counts; only one row per column is broadcast.
    """
    columns_df = small_table(
        df.sparkSession,
        list(enumerate(df.columns, 1)),
        "position int, column_name string",
    )
    renamed_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    value = col("value")
    counts_df = materialize(
        renamed_df.select(posexplode(array(*renamed_df.columns).cast("array<string>")))
        .groupBy(
            (col("pos") + 1).alias("position"), nullif("col", lit("")).alias("value")
        )
        .count()
        .withColumn(
            "number", when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))
        )
    )
    non_null_count = when(value.isNotNull(), col("count"))
    string_stats_df = materialize(
        counts_df.groupBy("position").agg(
            F.sum("count").alias("row_count"),
            F.sum(when(value.isNull(), col("count"))).alias("null_count"),
            count(value).alias("distinct_texts"),
            count(value).between(1, count("number")).alias("is_numeric"),
            F.min(when(value.isNotNull(), struct(-non_null_count, value)))[
                "value"
            ].alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    numeric_columns_df = broadcast(
        string_stats_df.where("is_numeric").select("position")
    )
    numeric_stats_df = _compute_numeric_stats(
        counts_df.where(value.isNotNull()).join(numeric_columns_df, "position")
    )
    mode_columns = [
        when(~col("is_numeric"), col(name)).alias(name)
        for name in ("top_value", "top_count")
    ]
    return (
        columns_df.join(string_stats_df, "position", "left")
        .fillna(
            {"row_count": 0, "null_count": 0, "distinct_texts": 0, "is_numeric": False}
        )
        .join(numeric_stats_df, "position", "left")
        .select(
            "column_name",
            "position",
            "row_count",
            "null_count",
            coalesce("distinct_numbers", "distinct_texts").alias("distinct_count"),
            "is_numeric",
            "min_value",
            "median_value",
            "max_value",
            *mode_columns,
        )
    )


def _compute_numeric_stats(counts_df: DataFrame) -> DataFrame:
    """Compute the distinct count, min, median and max of each numeric column.

    All columns share one distributed running count, in which each has a contiguous rank range.
    """
    # Significant digits distinguish numbers that round to the same double, such as long IDs.
    digits = btrim(regexp_replace("value", r"[eE].*|[^0-9]", ""), lit("0")).alias(
        "digits"
    )
    number_counts_df = counts_df.groupBy("position", "number", digits).agg(
        F.sum("count").alias("count")
    )
    sort_order = [asc("position"), asc("number"), asc("digits")]
    ranked_df = with_running_totals(number_counts_df, sort_order, through=col("count"))
    start_rank = col("through") - col("count") + 1
    bound_sums_df = ranked_df.groupBy("position").agg(
        (F.min(start_rank) + F.max("through")).alias("ends")
    )
    middle_values = [
        F.max(
            when(
                div(col("ends") + offset, 2).between(start_rank, col("through")),
                col("number"),
            )
        )
        for offset in (0, 1)
    ]
    return (
        ranked_df.join(broadcast(bound_sums_df), "position")
        .groupBy("position")
        .agg(
            count("*").alias("distinct_numbers"),
            F.min("number").alias("min_value"),
            (middle_values[0] / 2 + middle_values[1] / 2).alias("median_value"),
            F.max("number").alias("max_value"),
        )
    )
