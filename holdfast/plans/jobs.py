"""Scheduler entry points for the initial build and subsequent refreshes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import build, publication
from holdfast.plans.dashboard import refresh_dashboard
from holdfast.plans.refresh import apply_deliveries, ensure_features
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import read_upload
from holdfast.sources.schemas import UPLOADED_QUERY_LOG
from holdfast.sources.scratch import materialize, scratch_path
from holdfast.sources.store import Store
from holdfast.sources.tables import Records
from holdfast.warehouse.layers import FEATURES, RISKS


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all tables and views from the raw exports, and return the control totals of each.

    Duplicate keys and orphans are reported in separate tables, and the action list and the loss
    summary are exported. All tables are committed atomically, so a failed run is safe to retry.
    """
    with Store(spark, output_dir).transaction() as tables:
        build.build_warehouse(tables, data_dir)
    totals, _ = run_concurrently(
        spark,
        lambda: materialize(build.control_totals(tables)),
        lambda: build.export_reports(tables),
    )
    return totals


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV deliveries, rescore all buyers, and return their initial and current segments.

    A missing warehouse is initialized from the raw exports. ``previous_segment`` is based only on
    those exports. Rescoring is skipped when there are no new files.
    """
    with Store(spark, output_dir).transaction() as tables:
        ensure_features(tables, data_dir)
        previous_snapshot = tables.snapshot()

        def ensure_initial_segments() -> None:
            if not previous_snapshot.has(build.INITIAL_SEGMENTS):
                build.store_initial_segments(
                    tables, build.get_initial_warehouse(previous_snapshot, data_dir)
                )

        run_concurrently(
            spark, ensure_initial_segments, lambda: apply_deliveries(tables, data_dir)
        )
        if not tables.views:
            build.store_scores(tables)
    build.export_reports(tables)

    previous_segments = tables.read(build.INITIAL_SEGMENTS).withColumnRenamed(
        "segment", "previous_segment"
    )
    return (
        tables.read(RISKS)
        .join(previous_segments, "user_id", "left")
        .select(
            "user_id",
            "previous_segment",
            "segment",
            "churn_score",
            "total_revenue",
            "revenue_at_risk",
            "global_priority_rank",
            "recommended_action",
        )
    )


def warehouse_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse as plain Parquet tables and SQL views that any client can open.

    A missing warehouse is built and published first. It is then refreshed and published again.
    Returns per-column statistics, read back from the published output in a new session.
    """
    store = Store(spark, output_dir)
    refresh = partial(warehouse_refresh, spark, data_dir, store.root)
    if store.snapshot().names():
        refresh()
    else:
        with store.transaction() as tables:
            build.build_warehouse(tables, data_dir)
        # A refresh only writes to new directories, so it can run while the initial build is copied.
        run_concurrently(spark, partial(publication.publish, tables), refresh)
    publication.publish(store.snapshot())
    published = publication.open_published(spark.newSession(), store.root)

    def materialize_view(view: str) -> DataFrame:
        return materialize(published[view], folder=scratch_path(spark))

    views = run_concurrently(
        spark, *[partial(materialize_view, view) for view in build.VIEWS]
    )
    objects = {name: published[name] for name in build.TABLES}
    objects |= zip(build.VIEWS, views, strict=True)
    return materialize(publication.column_totals(objects), spark)


def user_features_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored features incrementally, applying only new deliveries."""
    store = Store(spark, output_dir)
    with store.transaction() as tables:
        ensure_features(tables, data_dir)
    with store.transaction() as tables:
        apply_deliveries(tables, data_dir)
    return tables.read(FEATURES)


def query_dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a query log from a directory of CSV files and replace every dashboard table."""
    upload = read_upload(spark, data_dir, UPLOADED_QUERY_LOG.schema)
    return refresh_dashboard(
        Store(spark, output_dir), Records(upload, UPLOADED_QUERY_LOG.key)
    )
