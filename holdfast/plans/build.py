"""Build the warehouse from the raw exports, layer by layer."""

import hashlib
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from holdfast.functions.exact import amount_sum_or_zero, to_cents
from holdfast.ingest import quality
from holdfast.ingest.loading import EXPORTED_COPIES, Loader
from holdfast.operators.joins import union_all
from holdfast.session import run_concurrently
from holdfast.sources.schemas import SHOP_TABLES
from holdfast.sources.store import Snapshot, Transaction
from holdfast.sources.tables import Records
from holdfast.warehouse import rules, views
from holdfast.warehouse.cleaning import read_clean, read_export
from holdfast.warehouse.exports import export_action_list, export_loss_summary
from holdfast.warehouse.layers import (
    BOUNDS_NOTE,
    FEATURES,
    LAYERS,
    RISKS,
    SCORES,
    SOURCES_NOTE,
    VIP_RANKS,
    Warehouse,
    invalidate_layer,
)
from holdfast.warehouse.scoring import SCORE_COLUMNS

# Each buyer's segment based only on the raw exports; the baseline for later refreshes.
INITIAL_SEGMENTS = "initial_segments"
TABLES = (*(table.clean_name for table in SHOP_TABLES), *LAYERS)
VIEWS = (
    "churn_risk_users",
    "vip_customers",
    "reengagement_targets",
    "revenue_loss_summary",
    "cohort_revenue_analysis",
)


def build_warehouse(tables: Transaction, data_dir: str) -> None:
    """Build all tables and views. All schemas are validated and all files listed up front."""
    spark = tables.spark
    exports = run_concurrently(
        spark, *[partial(read_export, spark, data_dir, t) for t in SHOP_TABLES]
    )
    _store_clean_tables(tables, exports)

    def store_layers() -> None:
        invalidate_layer(tables, FEATURES)
        store_features(tables, Warehouse(tables).features)
        store_scores(tables, initial=True)

    run_concurrently(spark, store_layers, partial(_store_quality_reports, tables))


def _store_clean_tables(tables: Transaction, exports: list[Records]) -> None:
    load_tasks = [
        partial(Loader.of_clean(tables, table).start_from, export)
        for table, export in zip(SHOP_TABLES, exports, strict=True)
    ]
    run_concurrently(tables.spark, *load_tasks)


def _store_quality_reports(tables: Transaction) -> None:
    """Write quality reports, reusing the deduplication counts to avoid rereading the exports."""
    tables_with_counts = [
        tables.read(table.clean_name).withColumnRenamed(EXPORTED_COPIES, "copies")
        for table in SHOP_TABLES
    ]
    clean_tables = [read_clean(tables, table) for table in SHOP_TABLES]
    run_concurrently(
        tables.spark,
        lambda: tables.replace(
            "repeated_keys", quality.report_duplicate_counts(*tables_with_counts)
        ),
        lambda: tables.replace("orphans", quality.summarize_orphans(*clean_tables)),
    )


def clean_tables_digest(tables: Snapshot) -> str:
    """Return a digest that changes whenever any clean table changes."""
    folders = [tables.folders(table.clean_name) for table in SHOP_TABLES]
    return hashlib.sha256(repr(folders).encode()).hexdigest()


def features_are_current(tables: Snapshot) -> bool:
    """Return whether the stored features reflect the clean tables, which other jobs may modify."""
    return tables.has(FEATURES) and tables.notes.get(
        SOURCES_NOTE
    ) == clean_tables_digest(tables)


def store_features(tables: Transaction, features: DataFrame) -> None:
    tables.replace(FEATURES, features)
    mark_features_current(tables)


def mark_features_current(tables: Transaction) -> None:
    """Mark the features as up to date with the clean tables and invalidate downstream layers."""
    invalidate_layer(tables, SCORES)
    tables.notes[SOURCES_NOTE] = clean_tables_digest(tables)


def get_initial_warehouse(tables: Snapshot, data_dir: str) -> Warehouse:
    """Return the exports-only warehouse, reusing the stored one if it has no incremental loads."""
    has_incremental_loads = any(
        tables.has(Loader.of_clean(tables, table).ledger) for table in SHOP_TABLES
    )
    return (
        Warehouse.of_exports(tables.spark, data_dir)
        if has_incremental_loads
        else Warehouse(tables)
    )


def store_initial_segments(tables: Transaction, warehouse: Warehouse) -> None:
    tables.replace(INITIAL_SEGMENTS, warehouse.scores.select("user_id", "segment"))


def store_scores(tables: Transaction, initial: bool = False) -> None:
    """Score the stored features, then write the scores, downstream tables and view definitions.

    The VIP ranks are materialized because a percentile and a rank over all customers are too
    expensive to recompute on every read of their view.
    """
    warehouse = Warehouse(tables)
    tables.notes[BOUNDS_NOTE], threshold = run_concurrently(
        tables.spark,
        lambda: warehouse.bounds,
        lambda: views.vip_threshold(warehouse.profiles),
    )
    scores = warehouse.scores
    run_concurrently(
        tables.spark,
        lambda: tables.replace(RISKS, warehouse.ranked_risks),
        lambda: tables.replace(VIP_RANKS, views.vip_ranks(scores, threshold)),
        lambda: tables.replace(SCORES, scores.select(*SCORE_COLUMNS)),
        *[partial(store_initial_segments, tables, warehouse)] * initial,
    )
    for name in VIEWS:
        template = (
            resources.files(__package__).joinpath(f"views/{name}.sql").read_text()
        )
        tables.views[name] = template.format_map(vars(rules))


def export_reports(tables: Snapshot) -> list[str]:
    """Publish the action list and the loss summary as CSV files, and return their paths."""
    warehouse = Warehouse(tables)
    actions = views.action_list(warehouse.ranked_risks, warehouse.users)
    explained_actions = views.explained_action_list(actions, warehouse.scores)
    return run_concurrently(
        tables.spark,
        lambda: export_action_list(explained_actions, tables.root),
        lambda: export_loss_summary(
            views.loss_summary(warehouse.ranked_risks), tables.root
        ),
    )


def control_totals(tables: Snapshot) -> DataFrame:
    """Return the row count and, where applicable, total revenue of each stored table and view."""
    reports = []
    for name, df in tables.register([*TABLES, VIP_RANKS]).items():
        revenue_aggs = [
            amount_sum_or_zero(to_cents(column)).alias("total_revenue")
            for column in ("total_revenue", "net_amount")
            if column in df.columns
        ]
        row_count = count("*").alias("row_count")
        if name != VIP_RANKS:
            reports.append(
                df.agg(lit(name).alias("object_name"), row_count, *revenue_aggs)
            )
    return union_all(*reports)
