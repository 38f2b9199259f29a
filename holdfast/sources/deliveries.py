"""Read delivered CSV files as numbered lines.

Deliveries are stored either as files in a directory or as one row per line in a Parquet landing
table of the same name. Reading line by line keeps large files splittable and prevents an unclosed
quote from consuming subsequent records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from holdfast.operators.joins import lookup_join
from holdfast.sources.files import Files, literal_path
from holdfast.sources.schemas import LINES
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import conform_to_schema, small_table, table_path


def has_landing_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Files(spark, data_dir).exists(table_path(data_dir, name))


def dataset_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the CSV datasets: files, plus directories and landing tables like ``orders_csv``."""
    names = {
        entry.removesuffix(".parquet")
        for entry in Files(spark, data_dir).names(data_dir)
    }
    return sorted(name for name in names if name.lower().endswith(("_csv", ".csv")))


def delivered_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return each ``file_name`` and its ``extent`` (lines or bytes), used to detect appends."""
    folder = f"{data_dir}/{name}"
    if has_landing_table(spark, data_dir, name) or not Files(spark, data_dir).exists(
        folder
    ):
        lines = read_lines(spark, data_dir, name)
        return lines.groupBy("file_name").agg(count("*").alias("extent"))
    listing = spark.read.format("binaryFile").load(literal_path(folder))
    return listing.select(_file_name(), col("length").alias("extent"))


def read_lines(
    spark: SparkSession,
    data_dir: str,
    name: str,
    selected_files: DataFrame | None = None,
) -> DataFrame:
    """Read the lines of dataset ``name``, optionally limited to ``selected_files.file_name``."""
    if has_landing_table(spark, data_dir, name):
        lines = conform_to_schema(
            spark.read.parquet(table_path(data_dir, name)), LINES, name
        )
        return _filter_by_files(lines, selected_files)
    files = Files(spark, data_dir)
    folder = f"{data_dir}/{name}"
    if files.exists(data_dir) and not files.exists(folder):
        # No files have been delivered for this feed yet.
        return small_table(spark, [], LINES.toDDL())
    return number_lines(
        spark,
        _filter_by_files(
            with_file_and_split(spark.read.text(literal_path(folder))), selected_files
        ),
    )


def _filter_by_files(lines: DataFrame, selected_files: DataFrame | None) -> DataFrame:
    """Filter ``lines`` to ``selected_files``, if given.

    File names sort in delivery order, so a lower bound on the name lets Spark skip older files.
    """
    if selected_files is None:
        return lines
    min_file_name = selected_files.agg(F.min("file_name")).first()[0]
    recent_lines = lines.where(col("file_name") >= lit(min_file_name))
    return lookup_join(
        recent_lines, selected_files.select("file_name"), ["file_name"], "left_semi"
    )


def _file_name() -> Column:
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(escaped_name).alias("file_name")


def with_file_and_split(text_df: DataFrame) -> DataFrame:
    """Add the file name and split offset to each row of a batch or streaming text source."""
    split = col("_metadata.file_block_start").alias("split")
    return text_df.select(_file_name(), split, col("value").alias("line"))


def number_lines(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``with_file_and_split`` without sorting lines.

    A task reads its split sequentially, so a line number is the position within the split plus
    the line count of the file's preceding splits.
    """
    lines = materialize(df.withColumn("position", monotonically_increasing_id()), spark)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select("file_name", "split", (cumulative_lines - col("last")).alias("shift"))
    )
    return lines.join(materialize(split_offsets), ["file_name", "split"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line"
    )
