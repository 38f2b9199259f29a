"""CSV file I/O for report exports and uploaded datasets."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from holdfast.functions.csv_fields import join_fields
from holdfast.operators.joins import union_all
from holdfast.sources.csv_pieces import split_csv_files
from holdfast.sources.files import Files, literal_path
from holdfast.sources.scratch import scratch_path

CRLF = "\r\n"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_BYTE_ORDER_MARK = "\ufeff"


def export_report(
    report: DataFrame, order: Sequence[Column], folder: str, name: str
) -> str:
    """Write a report of bounded size as one UTF-8 CSV file with a header and CRLF line endings.

    The file is written to a staging directory before it replaces any previous export, so readers
    never see a partial file. Returns the output path.
    """
    spark = report.sparkSession
    header = spark.range(1, numPartitions=1).select(
        lit(",".join(report.columns)).alias("_line")
    )
    rows = report.withColumns(
        {"_line": join_fields(report.schema), "_is_row": lit(True)}
    )
    lines = (
        union_all(rows, header).repartition(1).sortWithinPartitions("_is_row", *order)
    )

    files = Files(spark, folder)
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    path = f"{folder}/{name}.csv"
    try:
        lines.select("_line").write.text(staging_dir, compression="none", lineSep=CRLF)
        (part_file,) = files.names(staging_dir, ".txt")
        files.publish(f"{staging_dir}/{part_file}", path)
    finally:
        files.remove_own(staging_dir)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by ``export_report``; empty fields are null."""
    return _strict_reader(spark, schema).csv(path, lineSep=CRLF)


def read_upload(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read multiline CSV files, parsing empty fields as null and ``""`` as an empty string.

    All files must use the same line ending, LF or CRLF. It is set explicitly because Spark's
    auto-detection would also rewrite line breaks inside values.
    """
    line_sep = _detect_line_ending(spark, path)
    paths = split_csv_files(spark, path)
    # Spark also reads "" as null unless nullValue is set, so use a sentinel that no file contains.
    return _strict_reader(spark, schema).csv(
        paths, lineSep=line_sep, nullValue=uuid.uuid4().hex
    )


def read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_upload``, but read a file or directory of any name and schema as strings."""
    if path.rpartition("/")[2].startswith(("_", ".")) or path != literal_path(path):
        # Spark's CSV reader treats these names as metadata files or globs, even when escaped.
        temp_path = scratch_path(spark)
        Files(spark, path).copy(path, temp_path)
        path = temp_path
    line_sep = _detect_line_ending(spark, path)
    paths = split_csv_files(spark, path)

    def make_reader() -> DataFrameReader:
        return spark.read.options(multiLine=True, escape='"', lineSep=line_sep)

    # Spark renames empty and duplicate column names, which prevents header validation across files.
    schema = make_reader().csv(paths, header=True).schema
    header = make_reader().csv(paths).first()
    has_renamed_cols = schema.names != list(header or ())
    df = make_reader().csv(paths, schema, header=True, enforceSchema=has_renamed_cols)
    return df.toDF(*[name.removeprefix(_BYTE_ORDER_MARK) for name in df.columns])


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    header = spark.read.text(path, lineSep="\n").first()
    return CRLF if header and header.value.endswith("\r") else "\n"


def _strict_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that fails if a header or value does not match the schema."""
    return spark.read.schema(schema).options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        timestampNTZFormat=TIMESTAMP_FORMAT,
    )
