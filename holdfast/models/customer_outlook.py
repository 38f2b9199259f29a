"""Predict customer lapse probability and revenue over the next 180 days.

Both models use out-of-time validation. They are trained on features as of 180 days before the
cutoff and outcomes up to the cutoff, then applied to features as of the cutoff. To avoid leakage,
they use no data dated after the cutoff and no user attributes, which reflect the export date.

With less than a year of history before the cutoff, the later half of the history is used as the
label window, and the purchase odds are extrapolated from that window to 180 days.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    when,
)

from holdfast.functions.clock import to_date
from holdfast.functions.exact import from_hundredths, to_cents
from holdfast.retention.history import (
    LAPSE_HORIZON,
    backtest_cutoff,
    build_backtest_outcomes,
    scored_outcomes,
    is_on_or_before,
)
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.warehouse.features import counted
from holdfast.warehouse.layers import Warehouse

# Lookback window for the recent order and visit counts.
RECENT_WINDOW_DAYS = 90

_RIDGE_PENALTY = 0.002
_LARGEST_LOG_REVENUE = 40.0

_log = logging.getLogger(__name__)


class _FeatureSets(NamedTuple):
    """Labelled training features as of ``days`` before the cutoff, and features at the cutoff."""

    training: DataFrame
    current: DataFrame
    days: int

    def growth(self, lapse_probability: Column) -> Column:
        """Return the factor scaling orders up, and lapse probability down, from ``days`` to 180.

        Some customers churn permanently, so purchase odds grow sublinearly with the horizon.
        """
        return (
            lapse_probability
            + (1 - lapse_probability) * (LAPSE_HORIZON.days / self.days) ** 0.5
        )


def predict_lapse_probabilities(warehouse: Warehouse) -> DataFrame:
    """Return churn score, outcome and lapse probability per user scored at the backtest cutoff."""
    cutoff = backtest_cutoff(warehouse)

    def predict() -> DataFrame:
        feature_sets = _build_feature_sets(warehouse, cutoff)
        lapse_probability = _fit_lapse_model(feature_sets.training)
        scaled_probability = (
            lapse_probability / feature_sets.growth(lapse_probability)
        ).alias("lapse_probability")
        return feature_sets.current.select("user_id", scaled_probability)

    actual, predicted = run_concurrently(
        warehouse.spark, lambda: scored_outcomes(warehouse), predict
    )
    return actual.select("user_id", "churn_score", "lapsed").join(predicted, "user_id")


def predict_revenue(warehouse: Warehouse) -> DataFrame:
    """Return actual and predicted future revenue per user scored at the backtest cutoff.

    The prediction is the purchase probability times the revenue given a purchase, computed on the
    ln(1 + revenue) scale. It is therefore a typical amount, robust to a few very large orders.
    """
    training, current, _ = feature_sets = _build_feature_sets(
        warehouse, backtest_cutoff(warehouse)
    )
    actual, lapse_probability, log_revenue = run_concurrently(
        warehouse.spark,
        lambda: build_backtest_outcomes(warehouse).select(
            "user_id", _future_revenue().alias("actual_revenue")
        ),
        lambda: _fit_lapse_model(training),
        lambda: _fit_glm(
            training.where("NOT lapsed"), log1p(_future_revenue()), "gaussian", 0.0
        ),
    )
    clipped_log_revenue = least(
        greatest(log_revenue, lit(0.0)), lit(_LARGEST_LOG_REVENUE)
    )
    growth = feature_sets.growth(lapse_probability)
    predicted = expm1(
        (1 - lapse_probability / growth) * (clipped_log_revenue + log(growth))
    )
    return actual.join(
        current.select("user_id", predicted.alias("predicted_revenue")), "user_id"
    )


def _future_revenue() -> Column:
    return from_hundredths(greatest("later_cents", lit(0)))


def _fit_lapse_model(training: DataFrame) -> Column:
    return _fit_glm(training, col("lapsed").cast("double"), "binomial", 0.5)


def _fit_glm(training: DataFrame, label: Column, family: str, default: float) -> Column:
    """Fit a linear or logistic model of ``label`` and return it as an expression over ``traits``.

    If the label is constant or the training set is empty, no model can be fitted. In that case,
    log a warning and predict the constant label or ``default``, respectively.
    """
    summary = training.agg(F.count("*"), avg(label), F.min(label) < F.max(label))
    count, mean, has_variance = summary.first()
    if not has_variance:
        _log.warning(
            "no %s model can be fitted: %d examples, and none that differ",
            family,
            count,
        )
        return lit(mean if count else default)
    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(
        training.select(
            label.alias("label"), array_to_vector(col("traits")).alias("features")
        )
    )
    terms = [
        col("traits")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    ]
    linear_predictor = sum(terms, lit(model.intercept))
    return (
        1 / (1 + exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )


def _choose_training_days(orders: DataFrame, cutoff: date | None) -> int:
    """Return the label window in days: the median age of distinct order dates, capped at 180."""
    ages = orders.select(datediff(lit(cutoff), "day").alias("age")).distinct()
    median_age = ages.agg(ceil(median("age"))).first()[0]
    return min(median_age or 1, LAPSE_HORIZON.days)


def _build_feature_sets(warehouse: Warehouse, cutoff: date | None) -> _FeatureSets:
    order_history = counted(
        warehouse.orders.having("user_id").where(is_on_or_before("created_at", cutoff))
    )
    order_history = order_history.with_columns(
        day=to_date("created_at"), cents=to_cents("net_amount")
    )
    orders = order_history.unique("user_id", "day", "cents")
    training_days = _choose_training_days(order_history.frame, cutoff)

    def explode_snapshots(df: DataFrame) -> DataFrame:
        snapshots = df.withColumn("days_back", explode(lit([training_days, 0])))
        return snapshots.withColumn(
            "age", datediff(lit(cutoff), "day") - col("days_back")
        )

    age = col("age")
    key_cols = ["user_id", "days_back"]
    is_past = age >= 0
    is_recent = age.between(0, RECENT_WINDOW_DAYS - 1)
    order_features = (
        explode_snapshots(orders)
        .groupBy(*key_cols)
        .agg(
            count_if(is_past).alias("orders"),
            count_if(is_recent).alias("recent_orders"),
            F.min(when(is_past, age)).alias("since_order"),
            F.max(age).alias("tenure"),
            avg(when(is_past, log1p(F.abs(from_hundredths("cents"))))).alias("basket"),
            (F.min(age) >= 0).alias("lapsed"),
            F.sum(when(~is_past, col("cents"))).alias("later_cents"),
        )
        .where(col("orders") > 0)
    )
    events = warehouse.events.having("user_id").where(
        is_on_or_before("event_ts", cutoff)
    )
    visits = events.frame.select("user_id", to_date("event_ts").alias("day")).distinct()
    visit_features = (
        explode_snapshots(visits)
        .where(is_past)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("visits"),
            count_if(is_recent).alias("recent_visits"),
            F.min(age).alias("since_visit"),
        )
    )
    features = materialize(
        order_features.join(visit_features, key_cols, "left")
        .fillna(0, ["visits", "recent_visits", "basket"])
        .select(*key_cols, "lapsed", "later_cents", _feature_array().alias("traits"))
    )
    return _FeatureSets(
        features.where("days_back > 0"), features.where("days_back = 0"), training_days
    )


def _feature_array() -> Column:
    """Build the feature array. Inactivity is a stronger signal for previously active customers."""
    days_inactive = least("since_order", "since_visit")
    activity_rate = (col("orders") + col("visits")) / (
        col("tenure") - days_inactive + 30
    )
    base_features = (
        "since_order",
        "tenure",
        "orders",
        "recent_orders",
        "visits",
        "recent_visits",
    )
    return array(
        *map(log1p, [*base_features, days_inactive, days_inactive * activity_rate]),
        "basket"
    )
