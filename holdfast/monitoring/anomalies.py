"""Rule-based anomaly detection for query volume, latency, errors and query mix.

Threshold comparisons use integer arithmetic, so borderline cases are not affected by
floating-point error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    lit,
    median,
    rint,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from holdfast.functions.clock import to_date, hour_index, hour_start
from holdfast.functions.exact import to_wide_decimal
from holdfast.monitoring.hourly import has_failed, started_hour, latency_hundredths
from holdfast.operators.joins import join_null_safe, lookup_join
from holdfast.operators.quantiles import percentile_amount, percentiles
from holdfast.operators.runs import number_runs
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records

BASELINE_HOURS = 24
DEVIATION_THRESHOLD = 3

# An hour is part of an error episode if at least one in this many of a database's queries fails.
BAD_HOUR_QUERIES_PER_ERROR = 10

# A fingerprint has regressed if its recent median latency reaches this multiple of its baseline.
RECENT_DAYS = 7
REGRESSION_FACTOR = 2

# A fingerprint surges or drops if its count differs from the expected count by this factor.
MIX_FACTOR = 3

# Minimum sample size for reporting a regression or a query mix change.
MIN_QUERIES = 10


def detect_volume_anomalies(volume: DataFrame) -> DataFrame:
    """Flag hours in ``hourly_volume`` by their z-score against the preceding 24 hours.

    Each count is exploded onto the following hours, which avoids a globally ordered window.
    """
    n, count = BASELINE_HOURS, col("query_count")
    baseline_count = when(col("ahead") > 0, to_wide_decimal(count))
    rolling_sums = (
        volume.withColumn("ahead", explode(sequence(lit(0), lit(n))))
        .groupBy((hour_index("hour_start") + col("ahead")).alias("hour"))
        .agg(
            F.count("*").alias("hours"),
            F.max(when(col("ahead") == 0, count)).alias("query_count"),
            F.sum(baseline_count).alias("sum"),
            F.sum(baseline_count * baseline_count).alias("squares"),
        )
        .where(col("hours") == n + 1)
    )
    # The deviation from the mean is scaled by n, and the variance by n * (n - 1).
    scaled_deviation = count * n - col("sum")
    scaled_variance = col("squares") * n - col("sum") * col("sum")
    stddev = sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    meets_threshold = scaled_deviation * scaled_deviation * (
        n - 1
    ) >= scaled_variance * (n * DEVIATION_THRESHOLD**2)
    return rolling_sums.select(
        hour_start("hour").alias("hour_start"),
        count,
        (col("sum").cast("double") / n).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        try_divide(scaled_deviation.cast("double") / n, stddev).alias("z_score"),
        (meets_threshold & (scaled_deviation != 0)).alias("is_anomaly"),
    )


def detect_latency_anomalies(latency: DataFrame) -> DataFrame:
    """Compare each hour's p95 in ``hourly_latency`` with the median and MAD over all hours."""
    # A single partition is safe: one row per hour is under 10,000 a year, regardless of log size.
    global_window = Window.partitionBy()
    p95 = rint(col("p95_latency_ms") * 10_000)
    abs_deviation = F.abs(p95 - col("median"))
    return (
        latency.withColumn("median", median(p95).over(global_window))
        .withColumn("mad", median(abs_deviation).over(global_window))
        .select(
            "hour_start",
            "p95_latency_ms",
            percentile_amount("median").alias("median_p95_ms"),
            percentile_amount("mad").alias("mad_ms"),
            (abs_deviation > DEVIATION_THRESHOLD * col("mad")).alias("is_anomaly"),
        )
    )


def detect_latency_regressions(log: Records) -> DataFrame:
    """Compare each fingerprint's median latency in the last week with its earlier baseline.

    Failed queries are excluded.
    """
    last_day = log.frame.agg(to_date(F.max("started_at"))).first()[0]
    is_recent = datediff(lit(last_day), to_date("started_at")) < RECENT_DAYS
    successful_queries = (
        log.having("started_at", "fingerprint", "latency_ms")
        .where(~has_failed())
        .unique("fingerprint", is_recent.alias("recent"), latency_hundredths())
    )
    periods = {"baseline": ~col("recent"), "recent": col("recent")}
    aggregations = [
        F.max(when(in_period, col(source_col))).alias(f"{period}_{metric}")
        for metric, source_col in (("count", "n"), ("median", "p50"))
        for period, in_period in periods.items()
    ]
    baseline_median = col("baseline_median")
    recent_median = col("recent_median")
    return (
        percentiles(successful_queries, "latency", ["fingerprint", "recent"], [50])
        .groupBy("fingerprint")
        .agg(*aggregations)
        .where(
            (col("baseline_count") >= MIN_QUERIES)
            & (col("recent_count") >= MIN_QUERIES)
        )
        .select(
            "fingerprint",
            "baseline_count",
            "recent_count",
            percentile_amount(baseline_median).alias("baseline_median_ms"),
            percentile_amount(recent_median).alias("recent_median_ms"),
            when(baseline_median > 0, recent_median / baseline_median).alias(
                "slowdown"
            ),
            (
                (baseline_median > 0)
                & (recent_median >= REGRESSION_FACTOR * baseline_median)
            ).alias("is_regression"),
        )
    )


def detect_query_mix_changes(log: Records) -> DataFrame:
    """Flag fingerprints that are new on a day or far from their historical share of traffic.

    A count can also drop to zero, so days without queries must be evaluated too. Those rows are
    generated only for fingerprints frequent enough to trigger a drop, which skips the long tail.
    """
    counts = materialize(
        log.having("started_at", "fingerprint")
        .unique("fingerprint", to_date("started_at").alias("day"))
        .groupBy("fingerprint", "day")
        .agg(F.count("*").alias("queries"))
    )
    daily_totals = materialize(_daily_totals(counts))

    fingerprint_window = Window.partitionBy("fingerprint").orderBy("day")
    gap_end = coalesce(lead("day_no").over(fingerprint_window) - 1, "last_day_no")
    can_trigger_drop = col("so_far") * col("greatest_later_growth") >= MIN_QUERIES - 1
    gap_filled_counts = (
        lookup_join(counts, daily_totals, ["day"])
        .withColumn("so_far", F.sum("queries").over(fingerprint_window))
        .withColumn("until", when(can_trigger_drop, gap_end).otherwise(col("day_no")))
        .withColumn("judged_day_no", explode(sequence("day_no", "until")))
        .withColumn(
            "query_count",
            when(col("judged_day_no") == col("day_no"), col("queries")).otherwise(0),
        )
        .select(
            col("judged_day_no").alias("day_no"),
            "fingerprint",
            "query_count",
            (col("so_far") - col("query_count")).alias("earlier"),
        )
    )

    # Scale both counts by the earlier total so that the expected count is an integer.
    actual = to_wide_decimal("query_count") * col("earlier_total")
    expected = to_wide_decimal("earlier") * col("day_total")
    anomaly_type = (
        when(expected == 0, "new")
        .when(actual >= expected * MIX_FACTOR, "surge")
        .when(actual * MIX_FACTOR <= expected, "drop")
    )
    return (
        lookup_join(
            gap_filled_counts, daily_totals.where(col("earlier_total") > 0), ["day_no"]
        )
        .where(greatest(actual, expected) >= col("earlier_total") * MIN_QUERIES)
        .select(
            col("day").alias("query_date"),
            "fingerprint",
            "query_count",
            (expected.cast("double") / col("earlier_total")).alias("expected_count"),
            anomaly_type.alias("anomaly_type"),
        )
        .where(col("anomaly_type").isNotNull())
    )


def _daily_totals(counts: DataFrame) -> DataFrame:
    """Aggregate and number the days with traffic. One row per day fits in a single partition."""
    day_window = Window.orderBy("day")
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        counts.groupBy("day")
        .agg(F.sum("queries").alias("day_total"))
        .withColumns(
            {
                "day_no": row_number().over(day_window),
                "last_day_no": F.count("*").over(Window.partitionBy()),
                "earlier_total": F.sum("day_total").over(day_window) - col("day_total"),
            }
        )
        .withColumn(
            "greatest_later_growth",
            F.max(try_divide("day_total", "earlier_total")).over(later_days_window),
        )
    )


def find_error_episodes(log: Records) -> DataFrame:
    """Find runs of consecutive hours in which a database's error rate is at least 10%."""
    timestamped_log = log.having("started_at")
    high_error_hours = (
        timestamped_log.unique("db_name", started_hour(), has_failed())
        .groupBy("db_name", "hour")
        .agg(F.count("*").alias("queries"), count_if("failed").alias("errors"))
        .where(col("errors") * BAD_HOUR_QUERIES_PER_ERROR >= col("queries"))
        .withColumns({"start": col("hour"), "end": col("hour") + 1})
    )
    episode_window = Window.partitionBy("db_name", "run")
    summary = {
        "episode_start": hour_start(F.min("start").over(episode_window)),
        "episode_end": hour_start(F.max("end").over(episode_window)),
        "query_count": F.sum("queries").over(episode_window),
        "error_count": F.sum("errors").over(episode_window),
    }
    episode_hours = number_runs(high_error_hours, ["db_name"], gap=0).withColumns(
        summary
    )
    failed_queries = timestamped_log.frame.where(has_failed()).select(
        "db_name", started_hour(), "fingerprint"
    )
    return (
        join_null_safe(failed_queries.distinct(), episode_hours, ["db_name", "hour"])
        .groupBy("db_name", *summary)
        .agg(count_distinct("fingerprint").alias("failed_fingerprints"))
    )
