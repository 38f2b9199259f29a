"""Entry points for ingestion jobs and data quality checks."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.ingest import quality
from holdfast.ingest.drift import detect_empty_value_drift
from holdfast.ingest.inference import load_inferred, profile_columns
from holdfast.ingest.loading import Loader, read_delivered_records, with_change_type
from holdfast.ingest.parsing import (
    ORIGIN_COLUMNS,
    count_outcomes,
    validate_lines,
    rejected_lines,
)
from holdfast.ingest.profiling import profile_values
from holdfast.ingest.restatements import compute_monthly_restatements
from holdfast.ingest.versions import HISTORY_TABLE, update_history
from holdfast.operators.joins import union_all
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import read_as_strings
from holdfast.sources.deliveries import dataset_names, read_lines
from holdfast.sources.schemas import (
    EVENTS,
    HEADER_LINE,
    ORDERS,
    SHOP_TABLES,
    USERS,
    Table,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Records, read_records, small_table
from holdfast.warehouse.cleaning import read_clean, read_export


def clean_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the user export, fill in e-mail and country defaults, and store the result."""
    with Store(spark, output_dir).transaction() as txn:
        Loader.of_clean(txn, USERS).start_from(read_export(spark, data_dir, USERS))
    return read_clean(txn, USERS).frame


def load_users_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load user deliveries into a typed table, keeping the latest valid row per user."""
    return _load(spark, data_dir, output_dir, USERS)


def load_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order deliveries into a typed table, keeping the latest valid row per order."""
    return _load(spark, data_dir, output_dir, ORDERS)


def load_events_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load event deliveries into a typed table, keeping the first valid row per event."""
    return _load(spark, data_dir, output_dir, EVENTS)


def upsert_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered users into the clean table and flag changes since the export."""
    return _update_clean_table(spark, data_dir, output_dir, USERS)


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered orders into the clean table and flag changes since the export."""
    return _update_clean_table(spark, data_dir, output_dir, ORDERS)


def append_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new delivered events to the clean table and flag inserts since the export."""
    return _update_clean_table(spark, data_dir, output_dir, EVENTS)


def user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of each user's plan, country and active flag."""
    with Store(spark, output_dir).transaction() as txn:
        update_history(txn, data_dir)
    return txn.read(HISTORY_TABLE)


def csv_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each delivered file's lines by outcome and store rejected lines with their reason."""
    validated_dfs, header_dfs = [], []
    for table in SHOP_TABLES:
        lines = read_lines(spark, data_dir, table.deliveries_name)
        feed = lit(table.feed).alias("feed")
        key = col(table.key).alias("key")
        typed_df = validate_lines(lines, table.schema, table.key)
        validated_dfs.append(
            typed_df.select(feed, *ORIGIN_COLUMNS, key, "reason", "line")
        )
        header_dfs.append(
            lines.where(col("line_no") == HEADER_LINE).select(feed, *ORIGIN_COLUMNS)
        )
    combined_df = materialize(union_all(*validated_dfs))
    Store(spark, output_dir).replace(
        "rejected_lines", rejected_lines(combined_df, "feed")
    )
    return count_outcomes(union_all(combined_df, *header_dfs))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered dataset without a declared schema."""

    def infer_dataset_schema(name: str) -> DataFrame:
        profile_df = profile_columns(read_lines(spark, data_dir, name))
        return profile_df.select(lit(name).alias("dataset"), "*")

    tasks = [
        partial(infer_dataset_schema, table.deliveries_name) for table in SHOP_TABLES
    ]
    return union_all(*run_concurrently(spark, *tasks))


def csv_auto_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV file and ``*_csv`` dataset into its own table with an inferred schema."""
    names = dataset_names(spark, data_dir)
    if not names:
        raise FileNotFoundError(
            f"{data_dir} holds nothing whose name ends in .csv or _csv"
        )
    dataset_by_target = {}
    for name in names:
        target = re.sub(r"\W", "_", name)
        while target in dataset_by_target:
            target += "_"
        dataset_by_target[target] = name
    with Store(spark, output_dir).transaction() as txn:

        def load_dataset(target: str) -> DataFrame:
            return load_inferred(
                txn, target, read_lines(spark, data_dir, dataset_by_target[target])
            )

        return union_all(
            *run_concurrently(
                spark, *[partial(load_dataset, target) for target in dataset_by_target]
            )
        )


def dataset_profile(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of a CSV file or directory: null count, range and most frequent value.

    The dataset is named after the file or directory. Any existing profile for it is replaced.
    """
    path = str(path).rstrip("/")
    name = re.sub(r"(?i)\.csv$", "", path.rpartition("/")[2])
    profile_df = profile_values(read_as_strings(spark, path)).select(
        lit(name).alias("dataset"), "*"
    )
    delete_keys_df = small_table(spark, [(name,)], "dataset string")
    with Store(spark, output_dir).transaction() as txn:
        return txn.merge(
            "dataset_profile", profile_df, ["dataset"], removing=delete_keys_df
        )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how new and corrected orders have changed monthly revenue since the export."""
    export = read_records(spark, data_dir, ORDERS)
    return compute_monthly_restatements(
        export, read_delivered_records(spark, data_dir, ORDERS)
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in the raw exports."""
    return quality.repeated_keys(*_read_raw_exports(spark, data_dir))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and events that reference unknown users, and the revenue omitted from scores."""
    return quality.summarize_orphans(*_read_raw_exports(spark, data_dir))


def dq_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule for values that silently distort features and scores."""
    return quality.run_value_checks(*_read_raw_exports(spark, data_dir))


def dq_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files where a column's empty-value rate differs sharply from the export."""

    def check_drift(table: Table) -> DataFrame:
        lines = read_lines(spark, data_dir, table.deliveries_name)
        return detect_empty_value_drift(
            read_records(spark, data_dir, table), lines, table
        )

    return union_all(
        *run_concurrently(
            spark, *[partial(check_drift, table) for table in SHOP_TABLES]
        )
    )


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    target = f"{table.feed}_delivered"
    with Store(spark, output_dir).transaction() as txn:
        Loader(txn, table, target).load_new_files(data_dir)
    return txn.read(target)


def _update_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    export = read_export(spark, data_dir, table)
    with Store(spark, output_dir).transaction() as txn:
        loader = Loader.of_clean(txn, table)
        loader.seed(data_dir)
        loader.load_new_files(data_dir)
    return with_change_type(txn.read(loader.target), export, table)


def _read_raw_exports(spark: SparkSession, data_dir: str) -> list[Records]:
    return run_concurrently(
        spark, *[partial(read_records, spark, data_dir, t) for t in SHOP_TABLES]
    )
