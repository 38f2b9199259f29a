"""Split a table into contiguous, size-balanced shards using a distributed prefix sum.

Rows are range-partitioned, and the per-partition totals give each partition its global offset, so
each partition can assign its rows independently. The total byte range is divided evenly among the
shards, and each row is assigned to the shard that contains its midpoint.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from holdfast.llm.tables import temp_column_name, stage, with_struct_fields
from holdfast.sources.tables import small_table

RECORD_OVERHEAD = 8


def record_size(text_col: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus the size of a length prefix."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` within that shard.

    Shards and slots follow ``order``, with nulls first and ties broken deterministically by row
    content. A shard's size differs from the mean by at most the size of the largest row; a shard
    spanned by a very large row can be empty. ``size`` defaults to ``record_size``, and values that
    are null or below 1 are treated as 1.

    All rows are kept, and each duplicate gets its own slot. Existing columns with these three
    names are overwritten. Empty input returns an empty result. Every column is shuffled, so pass
    only those you need.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest((record_size() if size is None else size).cast("long"), lit(1))
    sort_key = struct(struct(*order).alias("order"), xxhash64(to_json(struct("*"))))
    packed_df = df.select(
        struct("*").alias("row"), size.alias("size"), sort_key.alias("key")
    )
    # Duplicates are interchangeable; a unique ID lets a skewed key span several partitions.
    packed_df = stage(packed_df.withColumn("serial", monotonically_increasing_id()))
    partitioned_df = stage(
        packed_df.repartitionByRange("key", "serial").withColumn(
            "part", spark_partition_id()
        )
    )
    ranked_df = _with_shard_and_rank(partitioned_df, num_shards)
    first_ranks_df = ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = col("rank") - col("first_rank")
    assignment_col = temp_column_name()
    assigned_df = ranked_df.join(broadcast(first_ranks_df), "shard").select(
        "row.*", struct("size", "shard", slot.alias("slot")).alias(assignment_col)
    )
    return with_struct_fields(assigned_df, col(assignment_col)).drop(assignment_col)


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned by ``shard``.

    The rows are already ordered, so reading a shard's files in name order preserves slot order.
    """
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _with_shard_and_rank(df: DataFrame, num_shards: int) -> DataFrame:
    """Add the shard and global rank, collecting and broadcasting only one row per partition."""
    totals = sorted(df.groupBy("part").agg(F.sum("size"), count("*")).collect())
    partition_ids, sizes, counts = zip(*totals or [(0, 1, 0)], strict=True)
    offsets_df = small_table(
        df.sparkSession,
        list(
            zip(
                partition_ids,
                accumulate(sizes, initial=0),
                accumulate(counts, initial=0),
            )
        ),
        "part int, bytes_before long, rows_before long",
    )
    partition_window = Window.partitionBy("part").orderBy("key", "serial")
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = col("bytes_before") + F.sum("size").over(cumulative_window)
    doubled_midpoint = (2 * end_offset - col("size")).cast("decimal(20, 0)")
    shard = call_function("div", doubled_midpoint * num_shards, lit(2 * sum(sizes)))
    rank = col("rows_before") + row_number().over(partition_window)
    joined_df = df.repartitionById(partition_ids[-1] + 1, "part").join(
        broadcast(offsets_df), "part"
    )
    return joined_df.select(
        "row", "size", shard.cast("int").alias("shard"), rank.alias("rank")
    )
