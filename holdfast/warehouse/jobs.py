"""Entry points for individual warehouse tables and views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from holdfast.operators.quantiles import percentile_amount
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import read_report
from holdfast.sources.scratch import scratch_path
from holdfast.sources.store import Store
from holdfast.warehouse import views
from holdfast.warehouse.exports import export_action_list, export_loss_summary
from holdfast.warehouse.layers import (
    FEATURES,
    RISKS,
    SCORES,
    Warehouse,
    invalidate_layer,
)
from holdfast.warehouse.rules import ACTION_LIST_LENGTH, FACTORS
from holdfast.warehouse.scoring import (
    SCORE_COLUMNS,
    Bounds,
    estimated_bounds,
    with_scores,
)


def user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each user's recency, frequency, revenue, engagement and sign-up cohort."""
    features = Warehouse.open(spark, data_dir, rebuilding=FEATURES).features
    return _replace_layer(Store(spark, output_dir), FEATURES, features)


def churn_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each buyer's churn score, four sub-scores and segment."""
    scores = Warehouse.open(spark, data_dir, rebuilding=SCORES).scores.select(
        *SCORE_COLUMNS
    )
    return _replace_layer(Store(spark, output_dir), SCORES, scores)


def revenue_at_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each buyer's revenue at risk, priority ranks, revenue tier and recommended action."""
    risks = Warehouse.open(spark, data_dir, rebuilding=RISKS).ranked_risks
    return _replace_layer(Store(spark, output_dir), RISKS, risks)


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot date and the percentiles used for the scores and the VIP list."""
    warehouse = Warehouse.open(spark, data_dir)
    bounds, threshold = _bounds_and_vip_threshold(warehouse)
    return warehouse.buyers.agg(
        lit(warehouse.snapshot_date).cast("date").alias("snapshot_date"),
        count("*").alias("scored_users"),
        *_as_amounts(bounds),
        threshold.alias("p85_revenue"),
    )


def approx_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score churn using approximate percentiles, computed in a single pass over the buyers."""
    buyers = Warehouse.open(spark, data_dir).buyers
    bounds = estimated_bounds(buyers)
    features = [factor.feature for factor in FACTORS]
    return with_scores(buyers, bounds).select(
        "user_id", *features, *_as_amounts(bounds), "churn_score", "segment"
    )


def churn_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 highest-priority at-risk customers to contact, with name and email."""
    return _action_list(Warehouse.open(spark, data_dir))


def churn_risk_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the action list with its sub-scores as a single CSV file and return its contents."""
    warehouse = Warehouse.open(spark, data_dir)
    report = views.explained_action_list(_action_list(warehouse), warehouse.scores)
    path = export_action_list(report, output_dir or scratch_path(spark))
    return read_report(spark, path, report.schema)


def vip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active customers among the top 15 percent by revenue."""
    warehouse = Warehouse.open(spark, data_dir)
    _, threshold = _bounds_and_vip_threshold(warehouse)
    return views.vip_list(warehouse.scores, warehouse.users, threshold)


def reengagement_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 500 churned customers who are most worth winning back."""
    warehouse = Warehouse.open(spark, data_dir)
    return views.win_back_list(warehouse.risks, warehouse.users)


def revenue_loss_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue, revenue at risk and potential recovery by segment, and export as CSV."""
    summary = views.loss_summary(Warehouse.open(spark, data_dir).risks)
    path = export_loss_summary(summary, output_dir or scratch_path(spark))
    return read_report(spark, path, summary.schema)


def cohort_revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and churn rate across sign-up months and plans."""
    return views.cohort_summary(Warehouse.open(spark, data_dir).scores)


def _replace_layer(store: Store, layer: str, rows: DataFrame) -> DataFrame:
    with store.transaction() as tables:
        invalidate_layer(tables, layer)
        return tables.replace(layer, rows)


def _action_list(warehouse: Warehouse) -> DataFrame:
    top_risks = warehouse.leading_risks(views.needs_contact(), ACTION_LIST_LENGTH)
    return views.action_list(top_risks, warehouse.users)


def _bounds_and_vip_threshold(warehouse: Warehouse) -> list:
    profiles = warehouse.profiles
    return run_concurrently(
        warehouse.spark, lambda: warehouse.bounds, lambda: views.vip_threshold(profiles)
    )


def _as_amounts(bounds: Bounds) -> list[Column]:
    return [
        percentile_amount(lit(bounds.get(factor.bound)).cast("long")).alias(
            factor.bound
        )
        for factor in FACTORS
    ]
