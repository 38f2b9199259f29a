"""Incremental updates to stored aggregates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import filter_new_keys, union_all, semi_join_changes
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Snapshot, Transaction

Combiners = Mapping[str, Callable[[str], Column]]


def combine_totals(
    dfs: Sequence[DataFrame], key: Sequence[str], combiners: Combiners
) -> DataFrame:
    """Combine partial aggregates into one row per key. Columns not in ``combiners`` are summed."""
    df = union_all(*dfs)
    agg_cols = [col for col in df.columns if col not in key]
    return df.groupBy(*key).agg(
        *[combiners.get(col, F.sum)(col).alias(col) for col in agg_cols]
    )


def combine_with_stored_totals(
    tables: Snapshot,
    name: str,
    increments: DataFrame,
    key: Sequence[str],
    combiners: Combiners | None = None,
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, ready to merge into table ``name``."""
    if not tables.has(name):
        return increments
    increments = materialize(increments)
    stored = tables.read_near(name, increments).select(*increments.columns)
    return combine_totals(
        [semi_join_changes(stored, increments, key), increments], key, combiners or {}
    )


def insert_if_absent(
    tables: Transaction,
    name: str,
    df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert and return the rows whose key is not in the table. ``df`` must be unique by key."""
    if tables.has(name):
        df = materialize(df, tables.spark)
        df = filter_new_keys(df, tables.read_near(name, df), key)
    return tables.merge(name, df, key, spread_by=spread_by)
