"""Gaps-and-islands grouping of rows into runs, such as sessions, bursts or episodes.

An interval is a row with integer ``start`` and ``end`` columns and additive measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from holdfast.functions.exact import floor_div


def aggregate_into_intervals(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Aggregate events into one interval per key and time bucket of length ``gap``.

    Events in the same bucket always belong to the same run. After this partial aggregation, a
    key's row count is bounded by the time span it covers, regardless of its event volume.
    """
    return (
        events.groupBy(*key, floor_div(col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            *_sums(sum_cols)
        )
        .drop("_slot")
    )


def number_runs(intervals: DataFrame, key: Sequence[str], gap: int) -> DataFrame:
    """Add ``run``, incremented when an interval starts over ``gap`` after all earlier ones end."""
    window = Window.partitionBy(*key).orderBy("start", "end")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_run_flag = when(col("start") - max_prior_end > gap, 1).otherwise(0)
    return intervals.withColumn("run", new_run_flag).withColumn(
        "run", F.sum("run").over(window)
    )


def merge_runs(
    intervals: DataFrame, key: Sequence[str], gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge intervals into one row per run. Input intervals may overlap or be nested."""
    return (
        number_runs(intervals, key, gap)
        .groupBy(*key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *_sums(sum_cols))
        .drop("run")
    )


def find_runs(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: int,
    sum_cols: Sequence[str],
    period: int,
    wanted: Column,
) -> DataFrame:
    """Find runs matching ``wanted``, for gaps so short that a key's buckets overload one task.

    Runs are first merged within each ``period``, a multiple of ``gap``. Only the few runs near a
    period boundary can cross it, so only those are shuffled to a single task per key.
    """
    intervals = aggregate_into_intervals(
        events, key, time_col, gap, sum_cols
    ).withColumn("_period", floor_div(col("start"), period))
    period_start = col("_period") * period
    is_interior = (col("start") >= period_start + gap) & (
        col("end") < period_start + period - gap
    )
    candidate_runs = (
        merge_runs(intervals, [*key, "_period"], gap, sum_cols)
        .where(wanted | ~is_interior)
        .withColumn("_period", when(is_interior, col("_period")))
    )
    return (
        merge_runs(candidate_runs, [*key, "_period"], gap, sum_cols)
        .where(wanted)
        .drop("_period")
    )


def _sums(sum_cols: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in sum_cols]
