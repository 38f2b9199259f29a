"""Approximate latency percentiles and heavy-hitter fingerprints using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from holdfast.functions.clock import to_date, hour_start
from holdfast.functions.exact import from_hundredths
from holdfast.monitoring.hourly import started_hour, latency_hundredths
from holdfast.sources.tables import Records

# A KLL sketch of this size has a rank error below 0.3%, even after merging.
_LATENCY_SKETCH_SIZE = 1024

# Tracking this many fingerprints keeps the count error below 0.1% of rows. A 0.75% threshold
# therefore reports every fingerprint with at least 1% of rows and none with less than 0.5%.
_MAX_TRACKED_FINGERPRINTS = 3000
_HEAVY_HITTER_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200


def latency_sketch(latency: Column | str) -> Column:
    """Aggregate latencies, in hundredths of a millisecond, into a KLL sketch."""
    return kll_sketch_agg_bigint(latency, _LATENCY_SKETCH_SIZE)


def merged_sketch(sketch: str) -> Column:
    return kll_merge_agg_bigint(sketch, _LATENCY_SKETCH_SIZE)


def estimated_latency(sketch: str, percent: int) -> Column:
    """Estimate a percentile in milliseconds (e.g. ``p95_latency_ms``); null for an empty sketch."""
    estimate = kll_sketch_get_quantile_bigint(sketch, lit(percent / 100))
    has_values = kll_sketch_get_n_bigint(sketch) > 0
    return from_hundredths(when(has_values, estimate)).alias(f"p{percent}_latency_ms")


def hourly_sketches(log: Records) -> DataFrame:
    """Compute the measurement count, maximum latency and latency sketch per hour and database."""
    return (
        log.having("started_at", "latency_ms")
        .unique("db_name", started_hour(), latency_hundredths())
        .groupBy(hour_start("hour").alias("hour_start"), "db_name")
        .agg(
            count("*").alias("measured_count"),
            from_hundredths(F.max("latency")).alias("max_latency_ms"),
            latency_sketch("latency").alias("sketch"),
        )
    )


def roll_up_latency(sketches: DataFrame) -> DataFrame:
    """Roll up ``hourly_sketches`` into hourly, daily and overall percentiles per database."""
    periods = [
        col("hour_start").alias("hour"),
        to_date("hour_start").cast("timestamp_ntz").alias("day"),
        lit(None).cast("timestamp_ntz").alias("all"),
    ]
    id_cols = sketches.drop("hour_start").columns
    return (
        sketches.unpivot(id_cols, periods, "period_type", "period_start")
        .groupBy("period_type", "period_start", "db_name")
        .agg(
            F.sum("measured_count").alias("measured_count"),
            F.max("max_latency_ms").alias("max_latency_ms"),
            merged_sketch("sketch").alias("sketch"),
        )
        .select(
            "*", *[estimated_latency("sketch", percent) for percent in (50, 95, 99)]
        )
        .drop("sketch")
    )


def find_heavy_hitters(log: Records) -> DataFrame:
    """Estimate each day's most frequent fingerprints. Log rows are not deduplicated."""
    top_k = call_function(
        "approx_top_k",
        col("fingerprint"),
        lit(_MAX_HEAVY_HITTERS),
        lit(_MAX_TRACKED_FINGERPRINTS),
    )
    fingerprint_counts = inline("frequent").alias("fingerprint", "approx_count")
    return (
        log.having("started_at", "fingerprint")
        .frame.groupBy(to_date("started_at").alias("query_date"))
        .agg(top_k.alias("frequent"), count("*").alias("day_total"))
        .select("query_date", fingerprint_counts, "day_total")
        .where(col("approx_count") >= col("day_total") * _HEAVY_HITTER_SHARE)
    )
