"""Entry points for the engagement reports."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.engagement import active_users
from holdfast.engagement.accounts import build_account_groups, find_moved_customers
from holdfast.engagement.funnel import compute_funnel
from holdfast.engagement.tracking import match_orders_to_events
from holdfast.session import run_concurrently
from holdfast.sources.store import Store
from holdfast.warehouse.layers import Warehouse


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per month and platform that go from page view to cart to purchase."""
    return compute_funnel(Warehouse.open(spark, data_dir).events)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts."""
    return active_users.count_rolling_active_users(
        Warehouse.open(spark, data_dir).events
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches per platform, and estimate users and sessions per period from them."""
    sketches_df = active_users.build_daily_sketches(
        Warehouse.open(spark, data_dir).events
    )
    stored_df = Store(spark, output_dir).replace("active_user_sketches", sketches_df)
    return active_users.estimate_periods(stored_df)


def purchase_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each counted order to its user's nearest purchase event to find untracked orders."""
    warehouse = Warehouse.open(spark, data_dir)
    return match_orders_to_events(warehouse.orders, warehouse.events)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an e-mail or session, to distinguish account switches from churn."""
    warehouse = Warehouse.open(spark, data_dir)
    return build_account_groups(warehouse.users, warehouse.events)


def moved_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-risk or churned customers who still buy on a linked account and need no outreach."""
    warehouse = Warehouse.open(spark, data_dir)
    users, events = warehouse.users, warehouse.events
    groups_df, risks_df = run_concurrently(
        spark, lambda: build_account_groups(users, events), lambda: warehouse.risks
    )
    return find_moved_customers(groups_df, risks_df)
