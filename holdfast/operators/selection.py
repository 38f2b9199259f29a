"""Exact order statistics of a few measures over a whole table, without shuffling the table.

Each pass buckets the values by their leading bits, so only histograms of bounded size are
shuffled. The counts identify the buckets that contain the target positions, and the next pass
refines only those. Two passes resolve values up to a million, and three up to 17 billion.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    greatest,
    lit,
    log2,
    xxhash64,
)

# The first pass has under 4,000 buckets per measure; later passes have 16,384 per target position.
_INITIAL_BITS = 6
_REFINEMENT_BITS = 14


class OrderStatistics(NamedTuple):
    """A measure's value count and its values at the requested positions."""

    n: int
    found: list[int]


class _HistogramBucket(NamedTuple):
    low: int
    high: int
    size: int
    tag: int


def values_at(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    positions_fn: Callable[[int], Sequence[int]],
    weight_col: str | None = None,
) -> dict[tuple, OrderStatistics]:
    """Return each measure's values at the given positions in ascending sort order.

    ``value_col`` holds integers; nulls are ignored. ``group_cols`` identify the measure and must
    have a small, fixed cardinality; use ``quantiles`` for data-dependent groups.
    ``positions_fn`` maps the value count ``n`` to positions from 1 to ``n``. ``weight_col`` holds
    optional frequency weights; without it, each row counts once.
    """
    count_expr = F.sum(weight_col) if weight_col else F.count("*")
    candidates = df.where(col(value_col).isNotNull())
    histograms: dict[tuple, list[_HistogramBucket]] = defaultdict(list)
    for bits in count(_INITIAL_BITS, _REFINEMENT_BITS):
        bucket_cols = _leading_bits(col(value_col).cast("long"), bits)
        tag = xxhash64(*group_cols, *bucket_cols)
        histogram_df = candidates.groupBy(*group_cols, *bucket_cols).agg(
            F.min(value_col), F.max(value_col), count_expr, tag
        )
        for row in histogram_df.collect():
            histograms[row[: len(group_cols)]].append(
                _HistogramBucket(*row[len(group_cols) + len(bucket_cols) :])
            )

        target_buckets = {
            measure: _locate_buckets(buckets, positions_fn)
            for measure, buckets in histograms.items()
        }
        unresolved_tags = {
            bucket.tag
            for buckets in target_buckets.values()
            for bucket in buckets
            if bucket.low < bucket.high
        }
        if not unresolved_tags:
            break
        candidates = candidates.where(tag.isin(*unresolved_tags))
        for buckets in histograms.values():
            buckets[:] = [
                bucket for bucket in buckets if bucket.tag not in unresolved_tags
            ]
    return {
        measure: OrderStatistics(
            sum(bucket.size for bucket in histograms[measure]),
            [bucket.low for bucket in buckets],
        )
        for measure, buckets in target_buckets.items()
    }


def overall_percentiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    percent: int,
    weight_col: str | None = None,
) -> dict[tuple, int]:
    """Return each measure's linearly interpolated percentile as an integer scaled by 100."""

    def bounding_positions(n: int) -> list[int]:
        lower = (n - 1) * percent // 100 + 1
        return [lower, min(lower + 1, n)]

    return {
        measure: low * 100 + (n - 1) * percent % 100 * (high - low)
        for measure, (n, (low, high)) in values_at(
            df, value_col, group_cols, bounding_positions, weight_col
        ).items()
    }


def overall_percentile(df: DataFrame, value: Column, percent: int) -> int | None:
    """Compute ``overall_percentiles`` for a single measure; return None if it has no values."""
    return overall_percentiles(
        df.select(value.alias("value")), "value", [], percent
    ).get(())


def _leading_bits(value: Column, bits: int) -> list[Column]:
    """Return the most significant bits of ``value`` and the number of bits shifted out."""
    bit_length = floor(log2(F.abs(value.cast("double")))) + 1
    shift = greatest(bit_length - bits, lit(0)).cast("int")
    return [call_function("shiftright", value, shift), shift]


def _locate_buckets(
    buckets: list[_HistogramBucket], positions_fn: Callable[[int], Sequence[int]]
) -> list[_HistogramBucket]:
    sorted_buckets = sorted(buckets)
    cumulative_counts = list(accumulate(bucket.size for bucket in sorted_buckets))
    return [
        sorted_buckets[bisect_left(cumulative_counts, position)]
        for position in positions_fn(cumulative_counts[-1])
    ]
