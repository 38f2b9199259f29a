"""Campaign lift measurement: contacted customers versus the holdout group.

Customers are analyzed by the action and arm of their first contact (intention to treat), even if
they later received a reminder by mistake, because only the first assignment was randomized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from holdfast.functions.clock import DAY, to_micros
from holdfast.functions.exact import from_hundredths, to_cents
from holdfast.functions.text import normalize_text
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import materialize
from holdfast.warehouse import rules

OBSERVATION_WINDOW = 30 * DAY

# Critical z-value for a two-sided 95% confidence interval.
_Z_CRITICAL = 1.96


def measure_lift(contacts: DataFrame, risks: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare scored customers' outcomes by action and arm in the 30 days after first contact.

    Customers whose observation window ends after the latest completed order are excluded.
    ``z_score`` tests the difference in the share who completed an order. ``recovery_rate`` is the
    incremental revenue per contacted customer divided by their mean revenue at risk, the measured
    counterpart of the assumed 25%. ``recovery_margin`` is its margin of error at 95% confidence.
    """
    completed_orders = materialize(
        orders.where(col("status") == rules.COMPLETED).select(
            "user_id",
            to_micros("created_at").alias("at"),
            to_cents("net_amount").alias("cents"),
        )
    )
    window_elapsed = col("since") + OBSERVATION_WINDOW <= lit(
        completed_orders.agg(F.max("at")).first()[0]
    )
    at_risk = risks.select("user_id", "revenue_at_risk")
    customers = materialize(
        _first_contacts(contacts).where(window_elapsed).join(at_risk, "user_id")
    )
    spending = (
        lookup_join(completed_orders, customers, ["user_id"])
        .where((col("at") - col("since")).between(1, OBSERVATION_WINDOW))
        .groupBy("user_id")
        .agg(from_hundredths(zeroifnull(F.sum("cents"))).alias("spent"))
    )
    return _compare_arms(customers.join(spending, "user_id", "left"))


def _first_contacts(contacts: DataFrame) -> DataFrame:
    """Return each user's first contact, with its action normalized.

    Actions are entered manually, so case and padding are ignored. Unknown actions become null.
    """
    actions = (*rules.SEGMENT_ACTIONS.values(), rules.WIN_BACK)
    action = coalesce(
        *[when(normalize_text("action") == name.lower(), name) for name in actions]
    )
    contact = struct(
        to_micros("contacted_at").alias("since"), "contact_id", "action", "is_holdout"
    )
    return (
        contacts.dropna(subset=["user_id", "contacted_at", "is_holdout"])
        .groupBy("user_id")
        .agg(F.min(contact).alias("first"))
        .select("user_id", "first.*")
        .withColumn("action", action)
    )


def _compare_arms(customers: DataFrame) -> DataFrame:
    converted = col("spent").isNotNull().cast("int")
    revenue = zeroifnull("spent")
    arms = {"contacted": ~col("is_holdout"), "holdout": col("is_holdout")}

    def mean_diff(metric: Column) -> Column:
        contacted, holdout = (avg(when(in_arm, metric)) for in_arm in arms.values())
        return contacted - holdout

    def standard_error(variance: Column) -> Column:
        return sqrt(
            sum(try_divide(variance, count_if(in_arm)) for in_arm in arms.values())
        )

    arm_metrics = []
    for arm, in_arm in arms.items():
        arm_metrics += [
            count_if(in_arm).alias(f"{arm}_users"),
            avg(when(in_arm, converted)).alias(f"{arm}_order_rate"),
            avg(when(in_arm, revenue)).alias(f"{arm}_revenue_per_user"),
        ]
    mean_at_risk = avg(when(arms["contacted"], col("revenue_at_risk")))
    margin_of_error = _Z_CRITICAL * standard_error(var_samp(revenue))
    return customers.groupBy("action").agg(
        *arm_metrics,
        try_divide(mean_diff(converted), standard_error(var_pop(converted))).alias(
            "z_score"
        ),
        try_divide(mean_diff(revenue), mean_at_risk).alias("recovery_rate"),
        try_divide(margin_of_error, F.abs(mean_at_risk)).alias("recovery_margin"),
    )
