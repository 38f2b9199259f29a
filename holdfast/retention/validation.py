"""Churn score validation: threshold evaluation and drift detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    last_day,
    least,
    lit,
    log,
    transform,
    try_divide,
    when,
    zip_with,
)

THRESHOLD_STEP = 5

# A population stability index (PSI) at or above DRIFT_LIMIT is commonly treated as drift.
DRIFT_BANDS = 10
DRIFT_LIMIT = 0.1


def _score_band(width: int) -> Column:
    """Return the zero-based score band, clamping scores outside 0-100 to the first or last band."""
    band = floor(col("churn_score") / width)
    return least(greatest(band, lit(0)), lit(100 // width - 1)).cast("int")


def threshold_tradeoffs(scored_outcomes: DataFrame) -> DataFrame:
    """Compute classification metrics for flagging customers at or above each score threshold.

    Every threshold has a row, even if it flags no additional customers. ``lift`` is ``precision``
    divided by the lapse rate of all scored customers. Customers with negative scores count toward
    that base rate but are never flagged.
    """
    band = when(col("churn_score") < 0, -1).otherwise(_score_band(THRESHOLD_STEP))
    thresholds = explode(lit(list(range(-THRESHOLD_STEP, 100, THRESHOLD_STEP))))
    matches_band = (col("from_score") == col("band") * THRESHOLD_STEP).cast("int")
    band_counts = (
        scored_outcomes.where(col("churn_score").isNotNull())
        .groupBy(band.alias("band"))
        .agg(count("*").alias("users"), count_if("lapsed").alias("lapsed"))
        .withColumn("from_score", thresholds)
        .groupBy("from_score")
        .agg(
            *[
                F.sum(matches_band * col(name)).alias(name)
                for name in ("users", "lapsed")
            ]
        )
    )
    # At most 21 rows remain, so unpartitioned windows are safe.
    cumulative_window = Window.orderBy(desc("from_score"))
    global_window = Window.partitionBy()
    flagged, true_positives = (
        F.sum(name).over(cumulative_window) for name in ("users", "lapsed")
    )
    total_users, total_lapsed = (
        F.sum(name).over(global_window) for name in ("users", "lapsed")
    )
    return band_counts.select(
        "from_score",
        flagged.alias("flagged_users"),
        true_positives.alias("lapsed_users"),
        try_divide(true_positives, flagged).alias("precision"),
        try_divide(true_positives, total_lapsed).alias("recall"),
        try_divide(flagged - true_positives, total_users - total_lapsed).alias(
            "false_alarm_rate"
        ),
        try_divide(
            try_divide(true_positives, flagged), total_lapsed / total_users
        ).alias("lift"),
    ).where("from_score >= 0")


def measure_score_drift(history: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of scores between consecutive month ends.

    Adds 0.5 to each band count (additive smoothing) so an empty band cannot make the PSI infinite.
    """
    bands = range(DRIFT_BANDS)
    histograms = (
        history.where(col("churn_score").isNotNull())
        .withColumn("band", _score_band(100 // DRIFT_BANDS))
        .groupBy("as_of_date")
        .agg(
            count("*").alias("scored_users"),
            array(*[count_if(col("band") == band) for band in bands]).alias("sizes"),
        )
    )
    shares = transform(
        "sizes", lambda n: (n + 0.5) / (col("scored_users") + DRIFT_BANDS / 2)
    )
    terms = zip_with(
        "shares", "before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    # At most 12 rows remain, so an unpartitioned window is safe.
    date_window = Window.orderBy("as_of_date")
    is_next_month = last_day(lag("as_of_date").over(date_window) + 1) == col(
        "as_of_date"
    )
    return (
        histograms.withColumn("shares", shares)
        .withColumn("before", when(is_next_month, lag("shares").over(date_window)))
        .where(col("before").isNotNull())
        .select("as_of_date", "scored_users", psi.alias("stability_index"))
        .withColumn("has_drifted", col("stability_index") >= DRIFT_LIMIT)
    )
