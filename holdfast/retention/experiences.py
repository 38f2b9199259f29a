"""Customer experience before a lapse, which the churn score does not capture."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    max_by,
    struct,
    try_divide,
    when,
)

from holdfast.functions.clock import to_date
from holdfast.retention.history import is_on_or_before
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records
from holdfast.warehouse.features import counted

PROMPT_DELIVERY_DAYS = 5


def lapse_rates_by_last_order(
    outcomes: DataFrame, orders: Records, cutoff: date | None
) -> DataFrame:
    """Compute lapse rates by attribute and value of each buyer's last order as of the cutoff.

    ``relative_risk`` is the group's lapse rate divided by the overall rate. It indicates
    correlation, not causation.
    """
    delivery_days = datediff(to_date("delivered_at"), to_date("created_at"))
    discount = col("discount_pct")
    attributes = {
        "status": col("status"),
        "delivery": when(delivery_days > PROMPT_DELIVERY_DAYS, "slow").when(
            delivery_days >= 0, "prompt"
        ),
        "discount": when(discount > 0, "some").when(discount == 0, "none"),
        "category": col("category"),
        "payment_method": col("payment_method"),
    }
    attribute_struct = struct(
        *[value.alias(name) for name, value in attributes.items()]
    )
    last_orders = (
        counted(orders.having("user_id").where(is_on_or_before("created_at", cutoff)))
        .frame.groupBy("user_id")
        .agg(max_by(attribute_struct, struct("created_at", "order_id")).alias("last"))
    )
    counts = materialize(
        outcomes.join(last_orders, "user_id")
        .select("lapsed", "last.*")
        .unpivot("lapsed", list(attributes), "trait", "value")
        .groupBy("trait", "value")
        .agg(count("*").alias("user_count"), count_if("lapsed").alias("lapsed_users"))
    )
    overall_rate = counts.agg(F.sum("lapsed_users") / F.sum("user_count")).scalar()
    lapse_rate = col("lapsed_users") / col("user_count")
    relative_risk = try_divide(lapse_rate, overall_rate)
    return counts.withColumns(
        {"lapse_rate": lapse_rate, "relative_risk": relative_risk}
    )
