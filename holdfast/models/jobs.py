"""Entry points for the machine learning jobs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.behaviour import detect_anomalous_hours
from holdfast.models.customer_outlook import (
    predict_lapse_probabilities,
    predict_revenue,
)
from holdfast.models.latency import predict_latencies
from holdfast.models.score_alternatives import cluster_customers, fit_weights
from holdfast.models.volume import forecast_volume
from holdfast.retention.history import scored_outcomes
from holdfast.sources.tables import read_log
from holdfast.warehouse.layers import Warehouse


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four groups by sub-score, as an alternative to the fixed segments."""
    return cluster_customers(Warehouse.open(spark, data_dir).scores)


def learned_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sub-score weights to observed lapses, for comparison with the configured weights."""
    return fit_weights(scored_outcomes(Warehouse.open(spark, data_dir)))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers place no order for 180 days, with out-of-time validation."""
    return predict_lapse_probabilities(Warehouse.open(spark, data_dir))


def future_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's revenue over 180 days, with out-of-time validation."""
    return predict_revenue(Warehouse.open(spark, data_dir))


def query_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict query latency to help identify unexpectedly slow queries."""
    return predict_latencies(read_log(spark, data_dir))


def query_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each database's hourly query volume two days ahead, alongside the actual counts."""
    return forecast_volume(read_log(spark, data_dir))


def learned_query_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with anomalous volume, latency, errors or rows scanned for each fingerprint."""
    return detect_anomalous_hours(read_log(spark, data_dir))
