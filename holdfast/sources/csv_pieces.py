"""Split large CSV files at record boundaries so the chunks can be read in parallel.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside a quoted field. The parity of the quote count in earlier splits resolves this.
"""

import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    repeat,
    replace,
    rtrim,
    when,
    zeroifnull,
)

from holdfast.functions.csv_fields import is_well_quoted
from holdfast.operators.joins import union_all
from holdfast.sources.files import literal_path
from holdfast.sources.scratch import materialize, scratch_path

_SPLIT_KEY = ["file", "split"]

_log = logging.getLogger(__name__)


def split_csv_files(spark: SparkSession, path: str) -> list[str]:
    """Split files into chunks of about one input split, each with a header, and return the paths.

    Nothing is split if all files already fit in one split. Files with malformed quoting must be
    parsed sequentially and are left intact; the remaining files are still split.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if (
        spark.read.format("binaryFile")
        .load(path)
        .where(col("length") > split_bytes)
        .isEmpty()
    ):
        return [path]
    quote_count = length("value") - length(replace("value", lit('"')))
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            quote_count.alias("quotes"),
            "value",
        )
    )
    splits = materialize(_find_split_boundaries(lines))
    lines = lines.join(splits.drop("header"), _SPLIT_KEY)
    bad_header_files = splits.where(~_is_complete_record(col("header"))).select("file")
    malformed_files = [
        row.file
        for row in _find_malformed_files(lines)
        .union(bad_header_files)
        .distinct()
        .collect()
    ]
    for file in malformed_files:
        _log.warning("%s is not plainly quoted, so it is read in one task", file)
    unsplit_paths = [literal_path(unquote(file)) for file in sorted(malformed_files)]
    lines, splits = (
        df.where(~col("file").isin(malformed_files)) for df in (lines, splits)
    )
    if malformed_files and splits.isEmpty():
        return [path]

    is_continuation = coalesce(col("position") <= col("cut_after"), lit(True))
    chunk_id = when(is_continuation, col("earlier_piece")).otherwise(col("split"))
    headers = splits.where("split > 0 AND cut_after IS NOT NULL").select(
        "file", col("split").alias("piece"), col("header").alias("value")
    )
    chunk_dir = scratch_path(spark)
    (
        union_all(lines.withColumn("piece", chunk_id), headers)
        .withColumn("piece", concat_ws("-", md5("file"), "piece"))
        .repartition("piece")
        .sortWithinPartitions("piece", "split", "position")
        .select("value", "piece")
        .write.partitionBy("piece")
        .text(chunk_dir, lineSep="\n")
    )
    return [f"{chunk_dir}/piece=*", *unsplit_paths]


def _find_split_boundaries(lines: DataFrame) -> DataFrame:
    """Find the line after which each split's first record begins.

    ``cut_after`` is null if the entire split lies inside one quoted field.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    cut_after = when(col("earlier_quotes") % 2 == 0, -1).otherwise(col("first_odd"))
    chunk_id = when(cut_after.isNotNull(), col("split"))
    return (
        lines.groupBy(_SPLIT_KEY)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.min(when(col("quotes") % 2 == 1, col("position"))).alias("first_odd"),
            min_by("value", "position").alias("first_line"),
        )
        .withColumn(
            "earlier_quotes", zeroifnull(F.sum("quotes").over(preceding_window))
        )
        .select(
            *_SPLIT_KEY,
            "earlier_quotes",
            cut_after.alias("cut_after"),
            F.max(chunk_id).over(preceding_window).alias("earlier_piece"),
            first("first_line").over(file_window).alias("header"),
        )
    )


def _find_malformed_files(lines: DataFrame) -> DataFrame:
    """Return the file of each line that is malformed after balancing multiline field quotes."""
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("position")
    running_quotes = col("earlier_quotes") + F.sum("quotes").over(split_window)
    opening, closing = (
        repeat(lit('"'), n % 2)
        for n in (running_quotes - col("quotes"), running_quotes)
    )
    balanced = lines.where("quotes > 0").withColumn(
        "value", concat(opening, "value", closing)
    )
    return balanced.where(~_is_complete_record(col("value"))).select("file")


def _is_complete_record(line: Column) -> Column:
    return is_well_quoted(rtrim(line, lit("\r")))
