"""Distributed ranks and running totals over a whole table.

An unpartitioned window sorts the table in a single task, and a window partitioned by a
low-cardinality column is hardly better. Instead, the table is range-partitioned into ordered
slices that are processed in parallel, and each slice adds an offset from the preceding ones.

An ``order`` must end in a unique column. Range partitioning uses the full sort key, so even a
heavily skewed value is split across slices. Range boundaries are sampled and may change on
recomputation, so the slices are materialized before any offsets are derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
)

from holdfast.operators.joins import join_null_safe
from holdfast.sources.scratch import materialize

_SLICE = "_slice"


def with_row_numbers(
    df: DataFrame, order: Sequence[Column], **numberings: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number as ``name`` and the group's row count as ``name_overall``.

    Each keyword maps an output name to the columns that partition its numbering. These must have
    a small, fixed cardinality, such as a segment or a tier. All numberings share one shuffle.
    """
    partitioned = _range_partition(df, order)
    for name, partition_cols in numberings.items():
        sorted_df = partitioned.sortWithinPartitions(*partition_cols, *order)
        partitioned = sorted_df.withColumn(name, monotonically_increasing_id())
    sliced = materialize(partitioned)

    # IDs are consecutive within a slice, and its last row number equals the cumulative row count.
    offset_exprs = []
    for name, partition_cols in numberings.items():
        group_window = Window.partitionBy(*partition_cols)
        running_window = group_window.orderBy(_SLICE)
        offset_exprs.append(
            (
                F.sum("_rows").over(running_window) - F.max(name).over(running_window)
            ).alias(f"_{name}")
        )
        offset_exprs.append(F.sum("_rows").over(group_window).alias(f"{name}_overall"))
    group_cols = sorted(
        {column for partition_cols in numberings.values() for column in partition_cols}
    )
    last_ids = [F.max(name).alias(name) for name in numberings]
    slice_stats = _aggregate_slices(
        sliced, group_cols, count("*").alias("_rows"), *last_ids
    )
    offsets = broadcast(slice_stats.select(_SLICE, *group_cols, *offset_exprs))
    return (
        join_null_safe(sliced, offsets, [_SLICE, *group_cols])
        .withColumns({name: col(name) + col(f"_{name}") for name in numberings})
        .drop(_SLICE, *[f"_{name}" for name in numberings])
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add each amount's inclusive running total as ``name`` and grand total as ``name_overall``.

    Amounts must not be null.
    """
    sliced = materialize(_range_partition(df.withColumns(amounts), order))
    slice_window = Window.partitionBy(_SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_exprs, running_totals = [], {}
    for name in amounts:
        offset_exprs.append(
            (F.sum(name).over(Window.orderBy(_SLICE)) - col(name)).alias(f"_{name}")
        )
        offset_exprs.append(
            F.sum(name).over(Window.partitionBy()).alias(f"{name}_overall")
        )
        running_totals[name] = col(f"_{name}") + F.sum(name).over(running_window)
    slice_sums = _aggregate_slices(
        sliced, [], *[F.sum(name).alias(name) for name in amounts]
    )
    joined = _join_slice_aggregates(sliced, slice_sums.select(_SLICE, *offset_exprs))
    return joined.withColumns(running_totals).drop(
        _SLICE, *[f"_{name}" for name in amounts]
    )


def with_dense_rank(
    df: DataFrame, value_col: str, unique_col: str, rank_col: str
) -> DataFrame:
    """Add the descending dense rank of ``value_col``, which must not be null, as ``rank_col``.

    ``unique_col`` lets a skewed value span several slices. The result is globally ordered by
    rank and ``unique_col`` across partitions, so it needs no further sort.
    """
    sliced = materialize(_range_partition(df, [desc(value_col), asc(unique_col)]))
    slice_stats = _aggregate_slices(
        sliced,
        [],
        count_distinct(value_col).alias("values"),
        F.max(value_col).alias("first"),
        F.min(value_col).alias("last"),
    )
    offset_window = Window.orderBy(_SLICE)
    ties_previous = lag("last").over(offset_window).eqNullSafe(col("first"))
    offsets = slice_stats.withColumn(
        "new_values", col("values") - ties_previous.cast("long")
    ).select(
        _SLICE,
        (F.sum("new_values").over(offset_window) - col("values")).alias(rank_col),
    )
    local_rank = dense_rank().over(Window.partitionBy(_SLICE).orderBy(desc(value_col)))
    ranked = _join_slice_aggregates(sliced, offsets).withColumn(
        rank_col, col(rank_col) + local_rank
    )
    return ranked.sortWithinPartitions(rank_col, unique_col).drop(_SLICE)


def _range_partition(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(_SLICE, spark_partition_id())


def _aggregate_slices(
    sliced: DataFrame, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate to at most one row per shuffle partition and group, regardless of table size."""
    return sliced.groupBy(_SLICE, *group_cols).agg(*aggs).coalesce(1)


def _join_slice_aggregates(sliced: DataFrame, slice_aggs: DataFrame) -> DataFrame:
    """Repartition by slice ID and broadcast-join each slice to its single ``slice_aggs`` row."""
    num_partitions = max(
        len(sliced.inputFiles()), sliced.sparkSession.sparkContext.defaultParallelism
    )
    return sliced.repartitionById(num_partitions, _SLICE).join(
        broadcast(slice_aggs), _SLICE
    )
