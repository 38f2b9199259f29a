"""Publish the warehouse for clients that do not use this library.

``catalog.json`` lists the objects and their columns, with tables before dependent views. A table
is a directory of plain Parquet files, and a view is a file with a SELECT statement valid in both
Spark and DuckDB. All objects are written to new paths before the catalog is replaced, so a client
that reads through the catalog never sees a mix of two publications.
"""

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct
from pyspark.sql.types import NumericType, StringType

from holdfast.operators.joins import union_all
from holdfast.session import run_concurrently
from holdfast.sources.files import Files
from holdfast.sources.schemas import SHOP_TABLES
from holdfast.sources.store import Snapshot
from holdfast.warehouse.cleaning import read_clean
from holdfast.warehouse.layers import LAYERS, VIP_RANKS

CATALOG = "catalog.json"


def publish(tables: Snapshot) -> None:
    """Publish a built warehouse under its root directory. Unchanged tables are not copied."""
    spark, root = tables.spark, tables.root
    files = Files(spark, root)
    publish_dir = f"published/{uuid.uuid4().hex}"
    previous_entries = {entry["name"]: entry for entry in _read_catalog(spark, root)}
    table_dfs = {
        table.clean_name: read_clean(tables, table).frame for table in SHOP_TABLES
    }
    table_dfs |= {name: tables.read(name) for name in (*LAYERS, VIP_RANKS)}

    def publish_table(name: str) -> dict:
        version = uuid.uuid5(uuid.NAMESPACE_URL, " ".join(tables.folders(name))).hex
        if previous_entries.get(name, {}).get("version") == version:
            return previous_entries[name]
        table_dfs[name].write.parquet(f"{root}/{publish_dir}/{name}")
        return {
            "name": name,
            "kind": "table",
            "folder": f"{publish_dir}/{name}",
            "version": version,
        }

    entries = run_concurrently(
        spark, *[partial(publish_table, name) for name in table_dfs]
    )
    for name, statement in tables.views.items():
        files.create_text(f"{root}/{publish_dir}/{name}.sql", statement)
        entries.append(
            {"name": name, "kind": "view", "file": f"{publish_dir}/{name}.sql"}
        )
    for entry, df in zip(
        entries,
        _register_catalog_entries(spark.newSession(), root, entries).values(),
        strict=True,
    ):
        entry["columns"] = [{"name": name, "type": dtype} for name, dtype in df.dtypes]
    staging_path = f"{root}/{publish_dir}/{CATALOG}"
    files.create_text(staging_path, json.dumps(entries, indent=1))
    files.publish(staging_path, f"{root}/{CATALOG}")


def open_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register the published tables and views as temp views, and return them by name."""
    return _register_catalog_entries(spark, root, _read_catalog(spark, root))


def column_totals(objects: dict[str, DataFrame]) -> DataFrame:
    """Compute statistics per object and column that clients can use for reconciliation.

    Distinct counts run separately for each string column. In a single aggregation, each distinct
    value would be shuffled with a field for every other string column and every count and sum.
    """
    partial_stats = [
        stats.withColumn("object_name", lit(name))
        for name, df in objects.items()
        for stats in (_counts_and_sums(df), *_distinct_counts(df))
    ]
    stat_cols = ("row_count", "null_count", "distinct_count", "value_sum")
    return (
        union_all(*partial_stats)
        .groupBy("object_name", "column_name")
        .agg(*[F.max(name).alias(name) for name in stat_cols])
    )


def _counts_and_sums(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, leaving ``distinct_count`` null."""
    column_stats = []
    for field in df.schema:
        is_numeric = isinstance(field.dataType, NumericType)
        value_sum = F.sum(col(field.name).cast("double")) if is_numeric else lit(None)
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(field.name)).alias("null_count"),
                lit(None).cast("long").alias("distinct_count"),
                value_sum.cast("double").alias("value_sum"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _distinct_counts(df: DataFrame) -> list[DataFrame]:
    """Return the distinct count of each string column, each from a single-column scan."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return [
        df.agg(
            lit(name).alias("column_name"), count_distinct(name).alias("distinct_count")
        )
        for name in string_cols
    ]


def _read_catalog(spark: SparkSession, root: str) -> list[dict]:
    files = Files(spark, root)
    path = f"{root}/{CATALOG}"
    return json.loads(files.read_text(path)) if files.exists(path) else []


def _register_catalog_entries(
    spark: SparkSession, root: str, entries: list[dict]
) -> dict[str, DataFrame]:
    objects = {}
    for entry in entries:
        if entry["kind"] == "table":
            df = spark.read.parquet(f"{root}/{entry['folder']}")
        else:
            df = spark.sql(Files(spark, root).read_text(f"{root}/{entry['file']}"))
        df.createOrReplaceTempView(entry["name"])
        objects[entry["name"]] = df
    return objects
