"""SCD Type 2 history of each user's plan, country and active flag, which the clean table overwrites.

A late-arriving file can split an existing version, so all source records are stored alongside the
history. Versions are rebuilt from those records for each user that appears in a delivery.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from holdfast.functions.exact import div
from holdfast.ingest.loading import IncrementalLoader, null_origin_columns
from holdfast.ingest.parsing import ORIGIN_COLUMNS, is_accepted
from holdfast.operators.joins import lookup_join
from holdfast.sources.schemas import USERS
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Transaction
from holdfast.warehouse.cleaning import read_export, with_defaults

HISTORY_TABLE = "user_history"
TRACKED_COLUMNS = ("plan", "country", "is_active")

# A user's records are sorted in chunks of at most this many lines from a single file.
LINES_PER_CHUNK = 100_000

_RECORDS_TABLE = f"{HISTORY_TABLE}_records"
_USER_KEY = ["user_id"]


def update_history(txn: Transaction, data_dir: str) -> None:
    """Seed the history table from the export if needed, then apply new deliveries."""

    def merge_records(records_df: DataFrame) -> None:
        records_df = records_df.select("user_id", *ORIGIN_COLUMNS, *TRACKED_COLUMNS)
        affected_df = txn.merge(
            _RECORDS_TABLE,
            records_df,
            [*_USER_KEY, *ORIGIN_COLUMNS],
            spread_by=_USER_KEY,
        )
        if txn.has(HISTORY_TABLE):
            user_ids_df = materialize(affected_df.select(_USER_KEY).distinct())
            affected_df = lookup_join(
                txn.read_near(_RECORDS_TABLE, user_ids_df),
                user_ids_df,
                _USER_KEY,
                "left_semi",
            )
        txn.merge(HISTORY_TABLE, build_versions(affected_df), _USER_KEY)

    if not txn.has(HISTORY_TABLE):
        merge_records(
            read_export(txn.spark, data_dir, USERS)
            .unique(*TRACKED_COLUMNS)
            .withColumns(null_origin_columns())
        )
    IncrementalLoader(txn, USERS, HISTORY_TABLE).take_new_files(
        data_dir,
        lambda validated_df: merge_records(
            with_defaults(validated_df.where(is_accepted()), USERS)
        ),
    )


def build_versions(
    records_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Return one version per run of equal values for a user, with its origin and its successor's.

    To handle skew, runs are detected within each chunk and the per-user windows see only one row
    per chunk. Even a user with a third of all lines is therefore spread across tasks.
    """
    chunk_key = struct(
        "user_id", "file_name", div(col("line_no"), lines_per_chunk).alias("number")
    )
    chunk_window = Window.partitionBy("stretch").orderBy("origin")
    runs_df = materialize(
        records_df.select(
            chunk_key.alias("stretch"),
            struct(*ORIGIN_COLUMNS).alias("origin"),
            struct(*TRACKED_COLUMNS).alias("values"),
        )
        .withColumn(
            "repeats", lag("values").over(chunk_window).eqNullSafe(col("values"))
        )
        .where("NOT repeats")
        .withColumn("run", row_number().over(chunk_window))
        .withColumn("next_in_stretch", lead("origin").over(chunk_window))
    )

    # A chunk's first run may be a continuation of the previous chunk's last run.
    user_window = Window.partitionBy("stretch.user_id").orderBy("stretch")
    user_window_desc = Window.partitionBy("stretch.user_id").orderBy(desc("stretch"))
    later_chunks_window = user_window_desc.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = (
        lag("last_values").over(user_window).eqNullSafe(col("head.values")).cast("int")
    )
    first_change_origin = when(col("continued") == 1, col("head.next_in_stretch"))
    cumulative_versions = F.sum(col("runs") - col("continued")).over(user_window)
    chunks_df = (
        runs_df.groupBy("stretch")
        .agg(
            min_by(struct("values", "origin", "next_in_stretch"), "run").alias("head"),
            max_by("values", "run").alias("last_values"),
            F.max("run").alias("runs"),
        )
        .withColumn("continued", is_continuation)
        .select(
            "stretch",
            "continued",
            (cumulative_versions - col("runs")).alias("shift"),
            F.min(first_change_origin.otherwise(col("head.origin")))
            .over(later_chunks_window)
            .alias("next_beyond"),
        )
    )
    next_origin = coalesce("next_in_stretch", "next_beyond")
    return (
        runs_df.join(chunks_df, "stretch")
        .where("run > continued")
        .select(
            "stretch.user_id",
            (col("run") + col("shift")).alias("version"),
            "values.*",
            col("origin.file_name").alias("from_file"),
            col("origin.line_no").alias("from_line"),
            next_origin["file_name"].alias("to_file"),
            next_origin["line_no"].alias("to_line"),
            next_origin.isNull().alias("is_current"),
        )
    )
