"""Entry points for the query log reports."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.monitoring import (
    anomalies,
    bottlenecks,
    contention,
    hourly,
    patterns,
    sketches,
)
from holdfast.monitoring.objectives import error_budget_usage
from holdfast.monitoring.root_causes import explain_incidents
from holdfast.sources.store import Store
from holdfast.sources.tables import read_log


def query_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queries, fingerprints and connections per hour, including hours with no queries."""
    return hourly.hourly_volume(read_log(spark, data_dir))


def latency_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median, tail and maximum latency per hour."""
    return hourly.hourly_latency(read_log(spark, data_dir))


def error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate and most frequent error code per hour."""
    return hourly.hourly_errors(read_log(spark, data_dir))


def slow_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List queries at or above the p95 latency of the entire log."""
    log = read_log(spark, data_dir)
    return bottlenecks.list_slow_queries(log, bottlenecks.slow_threshold(log))


def slowest_per_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three slowest executions per fingerprint, with their SQL text."""
    return bottlenecks.slowest_runs(read_log(spark, data_dir))


def bottleneck_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fingerprints by their share of total database time."""
    return bottlenecks.rank_by_total_latency(read_log(spark, data_dir))


def table_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute database time, lock waits and errors to the tables that queries reference."""
    return bottlenecks.table_load(read_log(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose volume is three standard deviations from the preceding 24-hour mean."""
    return anomalies.detect_volume_anomalies(
        hourly.hourly_volume(read_log(spark, data_dir))
    )


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose tail latency is over three median absolute deviations from the baseline."""
    return anomalies.detect_latency_anomalies(
        hourly.hourly_latency(read_log(spark, data_dir))
    )


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints whose median latency has at least doubled in the last week."""
    return anomalies.detect_latency_regressions(read_log(spark, data_dir))


def query_mix_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints that are new, spike or drop on a day, relative to all earlier traffic."""
    return anomalies.detect_query_mix_changes(read_log(spark, data_dir))


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive hours with a high error rate into incidents per database."""
    return anomalies.find_error_episodes(read_log(spark, data_dir))


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how fast failed and slow queries burn each database's weekly error budget."""
    return error_budget_usage(read_log(spark, data_dir))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anomaly and error episode to databases, fingerprints, tables and locks."""
    return explain_incidents(read_log(spark, data_dir))


def statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queries across databases by normalized SQL text, ignoring literals and comments."""
    return patterns.normalized_query_stats(read_log(spark, data_dir))


def repeated_statement_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect N+1 patterns, where a client repeats a query in a tight loop instead of batching."""
    return patterns.detect_bursts(read_log(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak query concurrency per database and hour to detect saturation."""
    return contention.concurrency(read_log(spark, data_dir))


def blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each blocked query through its lock wait chain to the root blocker."""
    return contention.lock_chains(read_log(spark, data_dir))


def approx_latency_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store hourly latency sketches per database, and estimate percentiles per period from them."""
    sketch_df = sketches.hourly_sketches(read_log(spark, data_dir))
    return sketches.roll_up_latency(
        Store(spark, output_dir).replace("latency_sketches", sketch_df)
    )


def approx_heavy_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent fingerprints in bounded memory, at any cardinality."""
    return sketches.find_heavy_hitters(read_log(spark, data_dir))
