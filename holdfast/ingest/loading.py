"""Incremental loading of deliveries into stored tables.

Each stored row records its origin (file name and line number), which is null for rows from the
initial export. Conflicts are resolved by comparing origins, so loads are idempotent and files can
be applied in any order or batch. The exception is the append-only clean events table, where a
stored event is never overwritten by a later load.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from holdfast.ingest.parsing import (
    ORIGIN_COLUMNS,
    validate_lines,
    rejected_lines,
    deduplicate_accepted_rows,
)
from holdfast.operators.joins import (
    filter_new_keys,
    lookup_join,
    union_all,
    semi_join_changes,
)
from holdfast.session import run_concurrently
from holdfast.sources.deliveries import delivered_files, read_lines
from holdfast.sources.schemas import LINES, Table
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Transaction
from holdfast.sources.tables import Records
from holdfast.warehouse.cleaning import read_export, with_defaults

# Number of export rows with this row's key; null once a delivery has replaced the row.
EXPORTED_COPIES = "exported_copies"


class ChangeSet(NamedTuple):
    """The rows written by a load and the previous versions they replaced."""

    added: DataFrame
    displaced: DataFrame

    def signed(self) -> DataFrame:
        """Union added (``sign`` 1) and replaced (``sign`` -1) rows for incremental aggregation."""
        added_df, replaced_df = (
            df.withColumn("sign", lit(sign)) for df, sign in zip(self, (1, -1))
        )
        return union_all(added_df, replaced_df)


@dataclass(frozen=True)
class IncrementalLoader:
    """Ingests delivered lines of ``table`` for the stored table ``target``.

    Rejected lines are written to ``quarantine`` and per-file progress to ``ledger``, in the same
    commit as any writes of the accepted lines.
    """

    tables: Transaction
    table: Table
    target: str

    @property
    def quarantine(self) -> str:
        return f"{self.target}_quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.target}_files"

    def take_new_files[R](
        self, data_dir: str, process_batch: Callable[[DataFrame], R]
    ) -> R | None:
        """Run ``take_lines`` on files that are new or have grown; return None if there are none."""
        txn = self.tables
        feed = self.table.deliveries_name
        files_df = delivered_files(txn.spark, data_dir, feed)
        pending_df = None
        if txn.has(self.ledger):
            processed_df = txn.read(self.ledger)
            files_df = pending_df = materialize(
                files_df.join(processed_df, files_df.columns, "left_anti")
            )
            if pending_df.isEmpty():
                return None
        lines = read_lines(txn.spark, data_dir, feed, pending_df)
        result, _ = run_concurrently(
            txn.spark,
            lambda: self.take_lines(lines, process_batch),
            lambda: txn.merge(self.ledger, files_df, ["file_name"]),
        )
        return result

    def take_lines[R](
        self, lines: DataFrame, process_batch: Callable[[DataFrame], R]
    ) -> R:
        """Validate lines, pass them all to ``process_batch`` and quarantine the rejected ones.

        ``process_batch`` must be idempotent, because it may receive a line more than once.
        """
        txn = self.tables
        validated_df = materialize(
            validate_lines(lines, self.table.schema, self.table.key), txn.spark
        )
        rejected_df = rejected_lines(validated_df)
        result, _ = run_concurrently(
            txn.spark,
            lambda: process_batch(validated_df),
            lambda: txn.merge(
                self.quarantine,
                rejected_df,
                ORIGIN_COLUMNS,
                validated_df,
                ["file_name"],
            ),
        )
        return result


class Loader(IncrementalLoader):
    """Upserts into ``target``, keeping the latest version per key (the first if immutable)."""

    @classmethod
    def of_clean(cls, txn: Transaction, table: Table) -> "Loader":
        return (_AppendOnlyLoader if table.immutable else cls)(
            txn, table, table.clean_name
        )

    def start_from(self, export: Records) -> DataFrame:
        """Overwrite the target with the export and reset the quarantine and ledger."""
        self.tables.forget(self.quarantine, self.ledger)
        return self.tables.replace(self.target, _to_stored_rows(export))

    def seed(self, data_dir: str) -> None:
        """Create a missing target from the export in ``data_dir``, laid out for incremental loads."""
        if not self.tables.has(self.target):
            self._store(
                _to_stored_rows(read_export(self.tables.spark, data_dir, self.table))
            )

    def load_new_files(self, data_dir: str) -> ChangeSet:
        """Apply the deliveries received since the last load."""
        changes = self.take_new_files(data_dir, self._load)
        empty_df = self.tables.read(self.target).limit(0)
        return changes or ChangeSet(empty_df, empty_df)

    def load_lines(self, lines: DataFrame) -> ChangeSet:
        return self.take_lines(lines, self._load)

    def _load(self, validated_df: DataFrame) -> ChangeSet:
        incoming_df = with_defaults(
            deduplicate_accepted_rows(validated_df, self.table), self.table
        )
        existing_df = incoming_df.limit(0)
        if self.tables.has(self.target):
            aligned_df = union_all(self.tables.read(self.target).limit(0), incoming_df)
            incoming_df, existing_df = self._prevailing(materialize(aligned_df))
        added_df = self._store(incoming_df)
        return ChangeSet(
            added_df, semi_join_changes(existing_df, added_df, [self.table.key])
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return self.tables.merge(self.target, df, [self.table.key])

    def _prevailing(self, incoming_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return incoming rows not superseded by a stored row, and stored rows for all incoming keys."""
        key = self.table.key
        existing_df = materialize(
            semi_join_changes(
                self.tables.read_near(self.target, incoming_df), incoming_df, [key]
            )
        )
        origins_df = existing_df.where(col("file_name").isNotNull()).select(
            col(key).alias("_key"), struct(*ORIGIN_COLUMNS).alias("_origin")
        )
        existing_origin = col("_origin")
        incoming_origin = struct(*ORIGIN_COLUMNS)
        is_superseded = (
            existing_origin < incoming_origin
            if self.table.immutable
            else existing_origin > incoming_origin
        )
        return (
            incoming_df.join(
                origins_df, (col(key) == col("_key")) & is_superseded, "left_anti"
            ),
            existing_df,
        )


class _AppendOnlyLoader(Loader):
    """Appends only records with new keys, which avoids rewriting the largest table."""

    def _store(self, df: DataFrame) -> DataFrame:
        return self.tables.append(self.target, df)

    def _prevailing(self, incoming_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Filter out existing keys in one scan, using Parquet statistics to skip out-of-range data."""
        key = self.table.key
        key_range = incoming_df.agg(F.min(key), F.max(key)).first()
        in_range_df = self.tables.read(self.target).where(col(key).between(*key_range))
        return filter_new_keys(incoming_df, in_range_df, [key]), incoming_df.limit(0)


def null_origin_columns() -> dict[str, Column]:
    """Return null origin columns for rows that come from the export."""
    return {column: lit(None).cast(LINES[column].dataType) for column in ORIGIN_COLUMNS}


def _to_stored_rows(export: Records) -> DataFrame:
    return export.counted(EXPORTED_COPIES).withColumns(null_origin_columns())


def read_delivered_records(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Return the valid delivered records, deduplicated by key, for read-only reports."""
    lines = read_lines(spark, data_dir, table.deliveries_name)
    validated_df = materialize(validate_lines(lines, table.schema, table.key))
    return with_defaults(deduplicate_accepted_rows(validated_df, table), table)


def with_change_type(stored_df: DataFrame, export: Records, table: Table) -> DataFrame:
    """Mark each stored row as inserted, updated or unchanged since the export.

    Only delivered rows can differ from the export, so the join is limited to those rows.
    """
    columns, key = export.frame.columns, export.key
    was_delivered = col("file_name").isNotNull()
    if table.immutable:
        change_type = when(was_delivered, "inserted").otherwise("unchanged")
        return stored_df.select(*columns, change_type.alias("change_type"))

    delivered_df = stored_df.where(was_delivered)
    replaced_df = lookup_join(
        export.frame, delivered_df.select(key), [key], "left_semi"
    )
    originals_df = replace(export, frame=replaced_df).by_key(
        struct(*columns).alias("_original")
    )
    change_type = (
        when(col("_original").isNull(), "inserted")
        .when(col("_original") == struct(*columns), "unchanged")
        .otherwise("updated")
    )
    return union_all(
        stored_df.where(~was_delivered).withColumn("change_type", lit("unchanged")),
        delivered_df.join(originals_df, key, "left").withColumn(
            "change_type", change_type
        ),
    ).select(*columns, "change_type")
