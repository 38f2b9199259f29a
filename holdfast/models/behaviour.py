"""Learn a baseline for each query fingerprint and detect the hours that deviate from it.

Volume, latency, errors and rows scanned are each standardized against the fingerprint's own
baseline and noise level. Both are estimated from preceding hours only, so a sustained change
cannot mask its own onset. The correlation of the four signals is then estimated across all
fingerprints, and each hour is scored by its Mahalanobis distance: higher latency with more rows
scanned is normal, while higher latency for the same rows is not. Latency is long-tailed, so a
single query makes its hour anomalous only if the fingerprint's previous or next active hour
corroborates it.
"""

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_sort,
    avg,
    col,
    count_distinct,
    count_if,
    covar_pop,
    exp,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    pmod,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.clock import hour_start
from holdfast.functions.exact import floor_div
from holdfast.models.volume import WEEK_HOURS, estimate_weekly_seasonality
from holdfast.monitoring.hourly import has_failed, started_hour
from holdfast.operators.joins import union_all
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records

SIGNALS = ("volume", "latency", "errors", "rows_scanned")
DEVIATION_COLUMNS = tuple(f"{signal}_deviation" for signal in SIGNALS)

# Four standard normal deviations reach this distance about once in three million hours.
ANOMALY_THRESHOLD = 6.0

# Baselines use this many of the fingerprint's most recent active hours.
LOOKBACK_HOURS = WEEK_HOURS

# Prior weights for fingerprints with little history: unit variance counts as this many hours,
# and the overall error rate as this many queries.
_PRIOR_HOURS = 12
_PRIOR_QUERIES = 50

# Inactivity that follows this share of a fingerprint's active hours (e.g. nightly) is expected.
_HABITUAL_SHARE = 0.05

_MAD_TO_STDDEV = 1.4826
_MAX_INLIER_DEVIATION = 3.0
_CORRELATION_WEIGHT = 0.9


def detect_anomalous_hours(log: Records) -> DataFrame:
    """Return the four deviations, anomaly score and anomaly flag per fingerprint and hour.

    Each inactive period, up to the fingerprint's next query or the end of the log, is a single row
    with its duration in ``hours``. It is scored against the fingerprint's preceding query rate.
    """
    hourly_metrics = materialize(_aggregate_hourly_metrics(log))
    first_hour, last_hour, num_days, error_rate = hourly_metrics.agg(
        zeroifnull(F.min("hour")),
        zeroifnull(F.max("hour")),
        count_distinct(floor_div(col("hour"), 24)),
        (zeroifnull(F.sum("errors")) + 1) / (zeroifnull(F.sum("queries")) + 2),
    ).first()
    # Three samples of each weekday are needed to distinguish seasonality from an incident.
    seasonality = estimate_weekly_seasonality(
        hourly_metrics, first_hour, last_hour, by_weekday=num_days >= 21
    )
    deviations_df = materialize(
        _with_deviations(
            _with_exposure(hourly_metrics, seasonality, last_hour), error_rate
        )
    )
    periods = union_all(
        _build_active_hour_rows(deviations_df),
        _build_inactive_period_rows(deviations_df),
    )
    periods = periods.fillna(
        0, ["query_count", "error_count", "credible_latency", *DEVIATION_COLUMNS]
    )

    feature_cols = [
        name.replace("latency_deviation", "credible_latency")
        for name in DEVIATION_COLUMNS
    ]
    score = _mahalanobis(deviations_df, feature_cols)
    magnitudes = [
        struct(F.abs(deviation).alias("size"), lit(signal).alias("signal"))
        for signal, deviation in zip(SIGNALS, feature_cols, strict=True)
    ]
    return periods.select(
        "*",
        greatest(*magnitudes)["signal"].alias("main_signal"),
        score.alias("anomaly_score"),
        (score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
    ).drop("credible_latency")


def _aggregate_hourly_metrics(log: Records) -> DataFrame:
    """Aggregate counts, mean log latency and mean log rows scanned per fingerprint and hour."""
    return (
        log.having("started_at", "fingerprint")
        .unique(
            "fingerprint",
            started_hour(),
            has_failed(),
            F.log("latency_ms").alias("time"),
            log1p("rows_scanned").alias("work"),
        )
        .groupBy("fingerprint", "hour")
        .agg(
            F.count("*").alias("queries"),
            count_if("failed").alias("errors"),
            *[avg(name).alias(name) for name in ("time", "work")],
            *[F.count(name).alias(f"{name}_count") for name in ("time", "work")],
            F.min("time").alias("least_time"),
            F.max("time").alias("most_time"),
        )
    )


def _with_exposure(
    hourly_metrics: DataFrame, seasonality: list[float], last_hour: int
) -> DataFrame:
    """Add the gap after each hour (``silent_hours``) and the expected overall traffic for both."""
    cumulative_traffic = list(
        accumulate((volume + 0.5 for volume in seasonality), initial=0.0)
    )

    def traffic_before(hour: Column) -> Column:
        week_to_date = get(lit(cumulative_traffic), pmod(hour, WEEK_HOURS))
        return floor_div(hour, WEEK_HOURS) * cumulative_traffic[-1] + week_to_date

    hour = col("hour")
    with_next_hour = hourly_metrics.withColumn(
        "resumed", lead(hour, default=last_hour + 1).over(_fingerprint_window())
    )
    return with_next_hour.withColumns(
        {
            "silent_hours": col("resumed") - hour - 1,
            "traffic": traffic_before(hour + 1) - traffic_before(hour),
            "silent_traffic": traffic_before(col("resumed")) - traffic_before(hour + 1),
        }
    )


def _with_deviations(hourly_metrics: DataFrame, overall_error_rate: float) -> DataFrame:
    """Add each hour's standardized deviations from its fingerprint's rolling baselines."""
    lookback_window = _fingerprint_window().rowsBetween(-LOOKBACK_HOURS, -1)
    inclusive_window = _fingerprint_window().rowsBetween(-LOOKBACK_HOURS, 0)
    queries = col("queries")
    errors = col("errors")
    traffic = col("traffic")

    # A rate estimated from a short history is weak evidence about a long inactive period.
    exposure = F.sum(traffic).over(inclusive_window) + zeroifnull(
        F.sum("silent_traffic").over(lookback_window)
    )
    exposure_ratio = col("silent_traffic") / exposure
    baselines = {
        "expected_count": traffic * _median(queries / traffic).over(lookback_window),
        "steady_count": _median(queries).over(lookback_window),
        "missed_count": F.sum(queries).over(inclusive_window) * exposure_ratio,
        "surely_missed": F.sum(queries).over(inclusive_window) * log1p(exposure_ratio),
        "usual_time": _median("time").over(lookback_window),
        "usual_work": _median("work").over(lookback_window),
        "usual_errors": queries
        * (
            zeroifnull(F.sum(errors).over(lookback_window))
            + overall_error_rate * _PRIOR_QUERIES
        )
        / (zeroifnull(F.sum(queries).over(lookback_window)) + _PRIOR_QUERIES),
    }

    def scaled_mean_residual(name: str) -> Column:
        count = col(f"{name}_count")
        baseline_count = F.sum(f"{name}_count").over(lookback_window)
        sample_size_factor = sqrt(
            try_divide(count * baseline_count, count + baseline_count)
        )
        return (col(name) - col(f"usual_{name}")) * sample_size_factor

    # Some fingerprints scale with traffic and others run at a fixed rate; both are normal.
    expected = array_sort(array("expected_count", "steady_count", queries))[1]
    residuals = {
        "volume": _count_deviation(queries, expected),
        "silence": _count_deviation(lit(0), col("surely_missed")),
        "latency": scaled_mean_residual("time"),
        "rows_scanned": scaled_mean_residual("work"),
    }

    def robust_stddev(signal: str) -> Column:
        sample_count = F.count(signal).over(lookback_window)
        stddev = _MAD_TO_STDDEV * zeroifnull(
            _median(F.abs(signal)).over(lookback_window)
        )
        return sqrt(
            (sample_count * stddev**2 + _PRIOR_HOURS) / (sample_count + _PRIOR_HOURS)
        )

    history_weight = 1 / (1 + (_PRIOR_HOURS / F.count("*").over(inclusive_window)) ** 2)
    inactivity_scale = (
        -approx_percentile("silence", _HABITUAL_SHARE).over(lookback_window)
        / _MAX_INLIER_DEVIATION
    )
    deviations = {
        "volume_deviation": history_weight
        * col("volume")
        / greatest(robust_stddev("volume"), lit(1.0)),
        "silence_deviation": history_weight
        * col("silence")
        / greatest(inactivity_scale, lit(1.0)),
        "latency_deviation": col("latency") / robust_stddev("latency"),
        "errors_deviation": _poisson_excess(errors, col("usual_errors")),
        "rows_scanned_deviation": col("rows_scanned") / robust_stddev("rows_scanned"),
    }
    deviations_df = (
        hourly_metrics.withColumns(baselines)
        .withColumns(residuals)
        .withColumns(deviations)
    )
    return deviations_df.fillna(0, list(deviations)).withColumn(
        "credible_latency", _corroborated_latency_deviation()
    )


def _build_active_hour_rows(deviations_df: DataFrame) -> DataFrame:
    return deviations_df.select(
        "fingerprint",
        hour_start("hour").alias("hour_start"),
        lit(1).cast("long").alias("hours"),
        col("queries").alias("query_count"),
        "expected_count",
        col("errors").alias("error_count"),
        exp("time").alias("latency_ms"),
        exp("usual_time").alias("usual_latency_ms"),
        *DEVIATION_COLUMNS,
        "credible_latency",
    )


def _build_inactive_period_rows(deviations_df: DataFrame) -> DataFrame:
    return deviations_df.where("silent_hours > 0").select(
        "fingerprint",
        hour_start(col("hour") + 1).alias("hour_start"),
        col("silent_hours").alias("hours"),
        col("missed_count").alias("expected_count"),
        col("silence_deviation").alias("volume_deviation"),
    )


def _fingerprint_window() -> WindowSpec:
    """Partition by fingerprint and order by hour. Each partition has at most one row per hour."""
    return Window.partitionBy("fingerprint").orderBy("hour")


def _median(value: Column | str) -> Column:
    """Return a median aggregate that, unlike Spark's ``median``, supports window frames.

    ``approx_percentile`` is exact for frames this small.
    """
    return approx_percentile(value, 0.5)


def _count_deviation(count: Column, expected: Column) -> Column:
    """Return a count's deviation after the variance-stabilizing Anscombe transform."""
    return 2 * (sqrt(count + 3 / 8) - sqrt(expected + 3 / 8))


def _corroborated_latency_deviation() -> Column:
    """Cap an outlying latency deviation at what the hour's other queries or a neighbour support."""
    mean = col("time")
    baseline = col("usual_time")
    n = col("time_count")
    deviation = col("latency_deviation")
    extreme = when(mean > baseline, col("most_time")).otherwise(col("least_time"))
    trimmed_residual = try_divide(mean * n - extreme, n - 1) - baseline
    trimmed_ratio = try_divide(trimmed_residual, mean - baseline) * sqrt(
        try_divide(n - 1, n)
    )
    neighbours = [shift(deviation).over(_fingerprint_window()) for shift in (lag, lead)]
    direction = signum(deviation)
    support = [direction * other for other in (deviation * trimmed_ratio, *neighbours)]
    return direction * least(
        F.abs(deviation), greatest(*support, lit(_MAX_INLIER_DEVIATION))
    )


def _poisson_excess(count: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual if the count exceeds its expectation, otherwise 0."""
    deviance = 2 * (count * F.log(count / expected) - (count - expected))
    return when(count > expected, sqrt(F.abs(deviance))).otherwise(0.0)


def _mahalanobis(df: DataFrame, deviation_cols: list[str]) -> Column:
    """Return a Mahalanobis distance expression, with correlations estimated from inlier rows."""
    inliers = df.where(greatest(*map(F.abs, deviation_cols)) < _MAX_INLIER_DEVIATION)
    pairs = list(combinations(range(len(deviation_cols)), 2))
    pair_correlations = inliers.agg(
        *[_correlation(deviation_cols[i], deviation_cols[j]) for i, j in pairs]
    ).first()
    correlation = np.identity(len(deviation_cols))
    for (i, j), value in zip(pairs, pair_correlations, strict=True):
        correlation[i, j] = correlation[j, i] = _CORRELATION_WEIGHT * value
    whitening = np.linalg.inv(np.linalg.cholesky(correlation)).tolist()
    whitened = [
        sum(
            col(name) * weight for name, weight in zip(deviation_cols, row, strict=True)
        )
        for row in whitening
    ]
    return sqrt(sum(component**2 for component in whitened))


def _correlation(a: str, b: str) -> Column:
    return zeroifnull(try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))
