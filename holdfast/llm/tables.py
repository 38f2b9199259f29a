"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from holdfast.operators.joins import fits_broadcast
from holdfast.sources.scratch import materialize, scratch_path, scratch_scope
from holdfast.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    The files are not needed after the write, so executor disks hold only one step's shuffle data.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    if previous_value == "true":
        return materialize(df, folder=folder)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, folder=folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete the intermediate tables it staged."""
    folder = scratch_path(spark)
    with scratch_scope(spark):
        return stage(compute(), folder)


def with_join_hint(staged_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``staged_df`` is small enough, or a shuffle hash join otherwise.

    When joining to documents, both avoid sorting the texts, and a broadcast avoids shuffling them.
    """
    return staged_df.hint("broadcast" if fits_broadcast(staged_df) else "shuffle_hash")


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null ID and keep one row per ID, so operators can reference rows by ID.

    The row with the greatest ``content_col`` is kept. Uniqueness is checked on the ID column first,
    which avoids shuffling full rows when there are no duplicates.
    """
    df = df.where(col(id_col).isNotNull())
    id_counts_df = df.groupBy(col(id_col).alias("id")).count()
    if id_counts_df.where("count > 1").isEmpty():
        return df
    packed_df = df.select(col(id_col).alias("id"), struct("*").alias("row"))
    sort_key = struct(col("row")[content_col], to_json("row"))
    return (
        packed_df.groupBy("id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
