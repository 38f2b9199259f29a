"""Data quality reports for constraints that Parquet tables cannot enforce."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from holdfast.functions.exact import amount_sum_or_zero, to_cents
from holdfast.functions.text import normalize_text
from holdfast.operators.joins import lookup_join, union_all
from holdfast.session import run_concurrently
from holdfast.sources.schemas import EVENTS, ORDERS, SHOP_TABLES, USERS, Table
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records
from holdfast.warehouse import rules


def repeated_keys(*exports: Records) -> DataFrame:
    """Return the duplicate primary keys in users, orders and events, with their row counts."""
    row_count = count("*").alias("copies")
    return report_duplicate_counts(
        *[export.frame.groupBy(export.key).agg(row_count) for export in exports]
    )


def report_duplicate_counts(*key_count_dfs: DataFrame) -> DataFrame:
    """Build the ``repeated_keys`` report from precomputed per-key ``copies`` counts."""
    reports = [
        df.where("copies > 1").select(
            _table_name_column(table), col(table.key).alias("key_value"), "copies"
        )
        for table, df in zip(SHOP_TABLES, key_count_dfs, strict=True)
    ]
    return union_all(*reports)


def summarize_orphans(users: Records, orders: Records, events: Records) -> DataFrame:
    """Return the row count, time range and unattributed revenue per table and unknown user."""
    orphan_orders_df, orphan_events_df = run_concurrently(
        users.frame.sparkSession,
        lambda: _find_orphaned_rows(
            users, orders, "created_at", "status", "net_amount"
        ),
        lambda: _find_orphaned_rows(users, events, "event_ts"),
    )
    lost_cents = when(
        col("status").isin(*rules.COUNTED_STATUSES), to_cents("net_amount")
    )
    return union_all(
        _aggregate_per_user(
            orphan_orders_df,
            ORDERS,
            "created_at",
            amount_sum_or_zero(lost_cents).alias("lost_revenue"),
        ),
        _aggregate_per_user(orphan_events_df, EVENTS, "event_ts"),
    )


def _find_orphaned_rows(users: Records, records: Records, *columns: str) -> DataFrame:
    """Return the rows that reference a ``user_id`` missing from ``users``.

    The unknown IDs are computed first so that, when there are few, only their rows are shuffled.
    """
    records_with_user = records.having("user_id")
    user_ids_df = records_with_user.frame.select("user_id")
    flagged_df = user_ids_df.distinct().join(
        users.keys().withColumn("known", lit(True)), "user_id", "left"
    )
    unknown_ids_df = materialize(
        flagged_df.where(col("known").isNull()).select("user_id")
    )
    deduplicated_df = records_with_user.unique("user_id", *columns)
    return lookup_join(
        deduplicated_df, unknown_ids_df, ["user_id"], "left_semi", keys_like=user_ids_df
    )


def _aggregate_per_user(
    df: DataFrame, table: Table, timestamp_column: str, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(_table_name_column(table), "user_id").agg(
        count("*").alias("row_count"),
        F.min(timestamp_column).alias("first_seen"),
        F.max(timestamp_column).alias("last_seen"),
        *extra_aggs,
    )


def run_value_checks(users: Records, orders: Records, events: Records) -> DataFrame:
    """Return the number of records checked and violations found for each rule."""
    user_rules = {
        "missing_signup": col("created_at").isNull(),
        "bad_active_flag": ~col("is_active").isin(0, 1),
    }
    order_rules = {
        "misspelt_status": _is_noncanonical_label("status", rules.COUNTED_STATUSES),
        "missing_order_date": col("created_at").isNull(),
        "missing_net_amount": col("net_amount").isNull(),
        "negative_net_amount": col("net_amount") < 0,
        "order_before_signup": col("created_at") < col("signed_up_at"),
    }
    event_rules = {
        "misspelt_event_type": col("misspelt"),
        "missing_event_ts": col("event_ts").isNull(),
        "negative_duration": col("duration_sec") < 0,
    }
    orders_df = lookup_join(
        orders.unique("user_id", "status", "created_at", "net_amount"),
        users.unique(col("created_at").alias("signed_up_at")),
        ["user_id"],
        "left",
        keys_like=orders.frame,
    )
    is_misspelt_type = _is_noncanonical_label(
        "event_type", rules.EVENT_FEATURES.values()
    ).alias("misspelt")
    events_df = events.unique(is_misspelt_type, "event_ts", "duration_sec")
    return union_all(
        _count_violations(users.unique("created_at", "is_active"), USERS, user_rules),
        _count_violations(orders_df, ORDERS, order_rules),
        _count_violations(events_df, EVENTS, event_rules),
    )


def _is_noncanonical_label(column: str, labels: Collection[str]) -> Column:
    return ~col(column).isin(*labels) & normalize_text(column).isin(*labels)


def _count_violations(
    df: DataFrame, table: Table, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    counts = [
        count_if(condition).alias(rule)
        for rule, condition in violation_conditions.items()
    ]
    return (
        df.agg(count("*").alias("checked"), *counts)
        .unpivot("checked", list(violation_conditions), "rule_name", "violations")
        .select("rule_name", _table_name_column(table), "checked", "violations")
    )


def _table_name_column(table: Table) -> Column:
    return lit(table.name).alias("table_name")
