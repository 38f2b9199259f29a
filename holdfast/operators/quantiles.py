"""Exact percentiles that scale to any number and size of groups.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module
first builds a histogram with narrow buckets, uses cumulative counts to find the few buckets that
contain the target ranks, and sorts only the distinct values in those buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    floor,
    least,
    log1p,
    signum,
    when,
)

from holdfast.functions.exact import as_column, div
from holdfast.operators.joins import join_null_safe

# Log-scale buckets have a relative width of 2%, so 64-bit values need fewer than 4,400 buckets.
_BUCKETS_PER_LOG_UNIT = 50


def percentiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, as columns ``p50``, ``p95`` and so on.

    ``value_col`` must be an integer column. Percentiles are scaled by 100 so they remain integers.
    Null values are ignored, while null keys in ``group_cols`` form their own group. ``n`` and
    ``total`` hold the count and sum of each group's values. Groups with no values are omitted.
    """
    n = col("n")
    lower_ranks = [div((n - 1) * percent, 100) + 1 for percent in percents]
    ranks = [rank for low in lower_ranks for rank in (low, least(low + 1, n))]

    interpolated = []
    for index, percent in enumerate(percents):
        low, high = col("found")[2 * index], col("found")[2 * index + 1]
        weight = (n - 1) * percent % 100
        interpolated.append((low * 100 + weight * (high - low)).alias(f"p{percent}"))
    return _values_at(df, value_col, group_cols, ranks).select(
        *group_cols, n, "total", *interpolated
    )


def percentile_amount(scaled: Column | str) -> Column:
    """Convert a percentile of values in hundredths, itself scaled by 100, to the original unit."""
    return as_column(scaled) / 10_000


def _values_at(
    df: DataFrame, value_col: str, group_cols: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return each group's values at the given ranks as the array column ``found``.

    ``ranks`` are 1-based column expressions that may reference the group's value count ``n``.
    """
    value = col(value_col).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_copies"), bucket.alias("_band"))
    )

    group_window = Window.partitionBy(*group_cols)
    bucket_size = col("_size")
    first_rank = col("_below") + 1
    last_rank = col("_below") + bucket_size
    target_buckets = (
        value_counts.groupBy(*group_cols, "_band")
        .agg(
            F.sum("_copies").alias("_size"),
            F.sum(col(value_col) * col("_copies")).alias("total"),
        )
        .withColumns(
            {
                "_below": F.sum(bucket_size).over(group_window.orderBy("_band"))
                - bucket_size,
                "n": F.sum(bucket_size).over(group_window),
                "total": F.sum("total").over(group_window),
            }
        )
        .where(exists(array(*ranks), lambda rank: rank.between(first_rank, last_rank)))
    )

    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    cumulative_counts = (
        join_null_safe(value_counts, target_buckets, [*group_cols, "_band"])
        .repartition(*group_cols)
        .withColumn("_up_to", col("_below") + F.sum("_copies").over(bucket_window))
    )
    values = [F.min(when(col("_up_to") >= rank, col(value_col))) for rank in ranks]
    return cumulative_counts.groupBy(*group_cols, "n", "total").agg(
        array(*values).alias("found")
    )
