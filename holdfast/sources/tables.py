"""Read input tables and validate them against their declared schemas."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import ArrayType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.schemas import QUERY_LOG, Table

# Types that other writers use in place of a declared type and that can be cast to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"bigint", "smallint", "tinyint"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@dataclass(frozen=True)
class Records:
    """A DataFrame of records identified by ``key``, which may contain exact duplicates.

    Deduplication shuffles the whole table, so it is deferred until the required columns are
    known, and skipped for tables stored without duplicates. Min, max and distinct counts are
    unaffected by duplicates and read ``frame`` directly.
    """

    frame: DataFrame
    key: str
    has_copies: bool = True

    def where(self, condition: Column) -> "Records":
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> "Records":
        return replace(self, frame=self.frame.withColumns(columns))

    def having(self, *columns: str) -> "Records":
        """Filter to records where all the given columns are non-null."""
        return self.where(reduce(operator.and_, map(isnotnull, columns)))

    def unique(self, *columns: Column | str) -> DataFrame:
        """Return deduplicated records with the key and the given columns (default: all).

        Duplicates match in every column, so string and array columns can be added to the grouping
        key. Unlike ``dropDuplicates``, this avoids a sort and deduplicates before the shuffle. The
        other columns are aggregated, which lets Spark prune any that are unused downstream.
        """
        rows = self._select(columns)
        return self._collapse(rows) if self.has_copies else rows

    def counted(self, count_col: str) -> DataFrame:
        """Like ``unique`` for all columns, with each record's occurrence count in ``count_col``."""
        return self._collapse(self.frame, **{count_col: count("*")})

    def distinct(self, *columns: Column | str) -> DataFrame:
        """Like ``unique``, but lets Spark push a later numeric filter below the shuffle."""
        rows = self._select(columns)
        return rows.distinct() if self.has_copies else rows

    def keys(self) -> DataFrame:
        """Return the distinct keys.

        Join aggregates to the result with an inner or left join. Spark may push a semi or anti
        join below the aggregation, where the data can still be heavily skewed.
        """
        keys = self.frame.select(self.key)
        return keys.distinct() if self.has_copies else keys

    def by_key(self, *columns: Column | str) -> DataFrame:
        """Like ``unique``, but partitioned by the key, so joining on it needs no extra shuffle."""
        rows = self._select(columns)
        return rows.dropDuplicates([self.key]) if self.has_copies else rows

    def _collapse(self, rows: DataFrame, **extra_aggs: Column) -> DataFrame:
        group_cols = [
            field.name
            for field in rows.schema
            if field.name == self.key
            or isinstance(field.dataType, StringType | ArrayType)
        ]
        aggs = {
            name: F.max(name) for name in rows.columns if name not in group_cols
        } | extra_aggs
        if not aggs:
            return rows.distinct()
        agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
        return (
            rows.groupBy(*group_cols).agg(*agg_exprs).select(*rows.columns, *extra_aggs)
        )

    def _select(self, columns: Sequence[Column | str]) -> DataFrame:
        return self.frame.select(self.key, *columns) if columns else self.frame


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` and cast it to ``schema``, reordering columns and dropping extra ones."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{column} should be {expected} but is {actual_types.get(column, 'missing')}"
        for column, expected in expected_types.items()
        if actual_types.get(column)
        not in {expected, *_COMPATIBLE_TYPES.get(expected, ())}
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    return df.select(
        *[col(column).cast(dtype) for column, dtype in expected_types.items()]
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_records(spark: SparkSession, data_dir: str, table: Table) -> Records:
    df = spark.read.parquet(table_path(data_dir, table.name))
    return Records(conform_to_schema(df, table.schema, table.name), table.key)


def read_log(spark: SparkSession, data_dir: str) -> Records:
    return read_records(spark, data_dir, QUERY_LOG)


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
