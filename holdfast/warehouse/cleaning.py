"""Clean tables: one row per key, with defaults for missing user fields."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from holdfast.sources.schemas import USERS, Table
from holdfast.sources.store import Snapshot
from holdfast.sources.tables import Records, read_records
from holdfast.warehouse import rules

_DEFAULTS = {
    USERS.name: {"email": rules.UNKNOWN_EMAIL, "country": rules.UNKNOWN_COUNTRY}
}


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Fill null or empty strings in columns that have a default. Nothing is trimmed or corrected."""
    filled_columns = {
        column: when(col(column) != "", col(column)).otherwise(default)
        for column, default in _DEFAULTS.get(table.name, {}).items()
    }
    return df.withColumns(filled_columns) if filled_columns else df


def read_export(spark: SparkSession, data_dir: str, table: Table) -> Records:
    """Read a raw export, validate its schema and fill in defaults."""
    records = read_records(spark, data_dir, table)
    return replace(records, frame=with_defaults(records.frame, table))


def read_clean(tables: Snapshot, table: Table) -> Records:
    """Read a stored clean table, which is already deduplicated."""
    df = tables.read(table.clean_name).select(*table.columns)
    return Records(df, table.key, has_copies=False)
