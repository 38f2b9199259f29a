"""Entry points for the retention reports."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.text import safe_folder_name
from holdfast.ingest.loading import read_delivered_records
from holdfast.retention import campaigns, explanations, history, purchases, validation
from holdfast.retention.experiences import lapse_rates_by_last_order
from holdfast.retention.lift import measure_lift
from holdfast.session import run_concurrently
from holdfast.sources.schemas import CAMPAIGN_CONTACTS, ORDERS
from holdfast.sources.store import Store
from holdfast.sources.tables import read_records
from holdfast.warehouse.layers import Warehouse
from holdfast.warehouse.scoring import is_buyer


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the counted revenue was returned or cancelled, per month and category."""
    warehouse = Warehouse.open(spark, data_dir)
    return purchases.leakage(warehouse.users, warehouse.orders)


def monthly_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's buyers and revenue into new, retained, reactivated and lapsed."""
    warehouse = Warehouse.open(spark, data_dir)
    return purchases.monthly_growth_accounting(warehouse.users, warehouse.orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative revenue per user for each sign-up cohort."""
    warehouse = Warehouse.open(spark, data_dir)
    return purchases.cohort_curves(warehouse.users, warehouse.orders)


def reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of buyers who have not reordered, by plan and days since first order."""
    warehouse = Warehouse.open(spark, data_dir)
    return purchases.survival_curves(
        warehouse.users, warehouse.orders, warehouse.snapshot_date
    )


def churn_score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time scores for the last twelve month ends.

    A rerun overwrites the partitions for these dates and preserves older ones.
    """
    warehouse = Warehouse.open(spark, data_dir)
    month_ends = history.month_ends_before(warehouse.snapshot_date)
    scores = history.scores_as_of(warehouse, month_ends).select(
        *history.HISTORY_COLUMNS
    )
    with Store(spark, output_dir).transaction() as txn:
        return txn.replace_partitions(
            "churn_score_history", scores, "as_of_date", month_ends
        )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts and revenue for month-over-month segment transitions."""
    return history.migrations(history.monthly_history(Warehouse.open(spark, data_dir)))


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the segment distribution of current customers over the next twelve months."""
    return history.project_segments(Warehouse.open(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the score by measuring the lapse rate of each segment as assigned 180 days ago."""
    return history.backtest(history.scored_outcomes(Warehouse.open(spark, data_dir)))


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each score threshold predicts lapses, to help tune segment boundaries."""
    return validation.threshold_tradeoffs(
        history.scored_outcomes(Warehouse.open(spark, data_dir))
    )


def lapse_by_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lapse rates by last-order attributes such as status, delivery and discount."""
    warehouse = Warehouse.open(spark, data_dir)
    cutoff = history.backtest_cutoff(warehouse)
    return lapse_rates_by_last_order(
        history.build_backtest_outcomes(warehouse), warehouse.orders, cutoff
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the score distribution."""
    return validation.measure_score_drift(
        history.monthly_history(Warehouse.open(spark, data_dir))
    )


def score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each churn score down into points per factor and identify its main driver."""
    return explanations.score_contributions(Warehouse.open(spark, data_dir).scores)


def score_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how segments and revenue at risk would change under alternative score weights."""
    return explanations.evaluate_weight_scenarios(
        Warehouse.open(spark, data_dir).scores
    )


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every buyer from 1 to 5 on recency, frequency and revenue, relative to all buyers."""
    features = Warehouse.open(spark, data_dir).feature_table(
        "user_id", "recency_days", "frequency", "total_revenue"
    )
    return explanations.rfm_grades(features.where(is_buyer()))


def ltv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source's lifetime value and active flag against observed revenue and churn."""
    warehouse = Warehouse.open(spark, data_dir)
    return explanations.reconcile_with_source(warehouse.profiles, warehouse.bounds)


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break revenue at risk down by plan, country and channel, with all subtotals."""
    return campaigns.risk_cube(Warehouse.open(spark, data_dir).risks)


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the priority list is needed to cover a given share of revenue at risk."""
    return campaigns.concentration(Warehouse.open(spark, data_dir).risks)


def country_worklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 50 most valuable customers to contact in each country and action partition."""
    warehouse = Warehouse.open(spark, data_dir)
    worklists = campaigns.build_worklists(warehouse.ranked_risks, warehouse.users)
    partition_cols = ["team", "recommended_action"]
    with_team = worklists.withColumn("team", safe_folder_name("country"))
    partitioned = with_team.repartition(
        spark.sparkContext.defaultParallelism, *partition_cols
    )
    return (
        Store(spark, output_dir)
        .replace("country_worklists", partitioned, partition_cols)
        .drop("team")
    )


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat buyers who have not ordered for more than twice their usual order interval."""
    return campaigns.find_overdue_customers(Warehouse.open(spark, data_dir).scores)


def campaign_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 10% holdout group, stratified by action and tier."""
    ranked = Warehouse.open(spark, data_dir).ranked_risks
    return campaigns.assign_holdout(ranked, "global_priority_rank")


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders from contacted and holdout customers in the 30 days after first contact."""
    warehouse = Warehouse.of_exports(spark, data_dir)
    risks, orders = run_concurrently(
        spark,
        lambda: warehouse.risks,
        lambda: read_delivered_records(spark, data_dir, ORDERS),
    )
    return measure_lift(
        read_records(spark, data_dir, CAMPAIGN_CONTACTS).frame, risks, orders
    )
