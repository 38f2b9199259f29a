"""Restatements of previously reported revenue caused by later deliveries."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from holdfast.functions.clock import month_index, format_month_index
from holdfast.functions.exact import amount_sum_or_zero, to_decimal_cents
from holdfast.operators.joins import lookup_join, union_all
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records
from holdfast.warehouse.rules import COUNTED_STATUSES


def compute_monthly_restatements(export: Records, delivered_df: DataFrame) -> DataFrame:
    """Reconcile the export's revenue with current revenue for each month.

    ``delivered_df`` holds the latest version of each delivered order. A correction reverses the
    exported amount, which may fall in a different month, and adds the corrected amount.
    """
    bookings = export.with_columns(**_revenue_columns())
    delivered_df = materialize(
        delivered_df.withColumns(_revenue_columns()).select(
            "order_id", *_revenue_columns()
        )
    )
    matched_df = lookup_join(
        bookings.frame, delivered_df.select("order_id"), ["order_id"], "left_semi"
    )
    originals_df = materialize(
        replace(bookings, frame=matched_df).unique(*_revenue_columns())
    )

    cents = col("cents")
    corrected_ids_df = originals_df.select("order_id", lit("corrected").alias("part"))
    components_df = union_all(
        bookings.having("cents")
        .unique(*_revenue_columns())
        .withColumn("part", lit("exported")),
        originals_df.withColumns({"cents": -cents, "part": lit("corrected")}),
        delivered_df.join(corrected_ids_df, "order_id", "left").fillna(
            {"part": "added"}
        ),
    )
    component_sums = [
        amount_sum_or_zero(when(col("part") == component, cents)).alias(
            f"{component}_revenue"
        )
        for component in ("exported", "added", "corrected")
    ]
    return (
        components_df.where(cents.isNotNull())
        .groupBy(col("month").alias("order_month"))
        .agg(*component_sums, amount_sum_or_zero(cents).alias("current_revenue"))
        .withColumn("order_month", format_month_index("order_month"))
    )


def _revenue_columns() -> dict[str, Column]:
    """Return columns for the order month and revenue in cents (null if the status is not counted)."""
    is_counted = col("status").isin(*COUNTED_STATUSES)
    return {
        "month": month_index("created_at"),
        "cents": when(is_counted, to_decimal_cents("net_amount")),
    }
