"""Query volume, latency and error metrics over time, bucketed by query start time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from holdfast.functions.clock import to_date, hour_index, hour_start
from holdfast.functions.exact import from_hundredths, hundredths
from holdfast.operators.joins import join_null_safe
from holdfast.operators.quantiles import percentile_amount, percentiles
from holdfast.sources.tables import Records


def started_hour() -> Column:
    return hour_index("started_at").alias("hour")


def latency_hundredths() -> Column:
    """Return the latency in hundredths of a millisecond."""
    return hundredths("latency_ms").alias("latency")


def has_failed() -> Column:
    """Flag queries with a non-null error code as failed, even if the code is an empty string."""
    return col("error_code").isNotNull().alias("failed")


def build_hour_spine(log: Records) -> DataFrame:
    """Generate one row per ``hour`` from the first query to the last.

    A single placeholder date can extend the range by decades, so days are repartitioned before
    being exploded into hours.
    """
    first = hour_index(F.min("started_at"))
    last = hour_index(F.max("started_at"))
    span = log.frame.agg(
        sequence(first, last, lit(24)).alias("starts"), last.alias("last")
    )
    days = span.select(explode("starts").alias("start"), "last")
    return days.repartition(
        days.sparkSession.sparkContext.defaultParallelism, "start"
    ).select(explode(sequence("start", least(col("start") + 23, "last"))).alias("hour"))


def hourly_volume(log: Records) -> DataFrame:
    """Count distinct queries, fingerprints and connections per hour, zero-filling empty hours."""
    counts = (
        log.having("started_at")
        .frame.groupBy(started_hour())
        .agg(
            count_distinct("query_id").alias("query_count"),
            count_distinct("fingerprint").alias("fingerprint_count"),
            count_distinct("connection_id").alias("connection_count"),
        )
    )
    return (
        build_hour_spine(log)
        .join(counts, "hour", "left")
        .select(hour_start("hour").alias("hour_start"), *counts.drop("hour").columns)
        .fillna(0)
    )


def hourly_latency(log: Records) -> DataFrame:
    """Compute mean, exact percentile and maximum latency for each hour with latency data."""
    latencies = log.having("started_at", "latency_ms").unique(
        started_hour(), latency_hundredths()
    )
    return percentiles(latencies, "latency", ["hour"], [50, 95, 99, 100]).select(
        hour_start("hour").alias("hour_start"),
        col("n").alias("measured_count"),
        _mean_latency(),
        *[
            percentile_amount(name).alias(f"{name}_latency_ms")
            for name in ("p50", "p95", "p99")
        ],
        percentile_amount("p100").alias("max_latency_ms"),
    )


def _mean_latency() -> Column:
    return (from_hundredths("total") / col("n")).alias("avg_latency_ms")


def hourly_errors(log: Records) -> DataFrame:
    """Compute the error count, error rate and most frequent error code for each hour with queries.

    Ties are broken by the smallest error code.
    """
    counts_by_code = (
        log.having("started_at")
        .unique(started_hour(), "error_code")
        .groupBy("hour", "error_code")
        .agg(count("*").alias("queries"))
    )
    failures = when(has_failed(), col("queries")).otherwise(0)
    return counts_by_code.groupBy(hour_start("hour").alias("hour_start")).agg(
        F.sum("queries").alias("query_count"),
        F.sum(failures).alias("error_count"),
        (F.sum(failures) / F.sum("queries")).alias("error_rate"),
        min_by("error_code", struct(-failures, "error_code")).alias("top_error_code"),
    )


def daily_overview(log: Records, slow_threshold_ms: Column) -> DataFrame:
    """Summarize volume, errors, latency and slow queries per day and database.

    A query is slow if its latency is at least ``slow_threshold_ms``.
    """
    group_cols = ["query_date", "db_name"]
    queries = log.having("started_at").unique(
        to_date("started_at").alias("query_date"),
        "db_name",
        "fingerprint",
        has_failed(),
        latency_hundredths(),
        (col("latency_ms") >= slow_threshold_ms).alias("slow"),
    )
    counts = queries.groupBy(*group_cols).agg(
        count("*").alias("query_count"),
        count_if("failed").alias("error_count"),
        (count_if("failed") / count("*")).alias("error_rate"),
        count_distinct("fingerprint").alias("fingerprint_count"),
        count_if("slow").alias("slow_count"),
    )
    latency_stats = percentiles(queries, "latency", group_cols, [95])
    return join_null_safe(counts, latency_stats, group_cols, "left").select(
        *counts.drop("slow_count").columns,
        _mean_latency(),
        percentile_amount("p95").alias("p95_latency_ms"),
        "slow_count",
    )
