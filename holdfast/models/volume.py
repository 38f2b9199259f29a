"""Forecast hourly query volume from daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.clock import hour_start
from holdfast.functions.exact import floor_div
from holdfast.monitoring.hourly import started_hour
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records

FORECAST_HOURS = 48
WEEK_HOURS = 7 * 24


def estimate_weekly_seasonality(
    counts: DataFrame, first_hour: int, last_hour: int, by_weekday: bool = True
) -> list[float]:
    """Estimate the total ``queries`` for each ``hour`` modulo a week from the given hour range.

    Each estimate is the hour-of-day median times the median weekday factor, which keeps it robust
    to spikes and outages. Days without any queries are treated as missing data and skipped.
    """
    hour = col("hour")
    time_of_day = pmod(hour, 24)
    weekday = pmod(floor_div(hour, 24), 7)
    hours_in_day = sequence(hour - time_of_day, hour - time_of_day + 23)
    queries_in_hour = when(col("hour_of_same_day") == hour, col("queries")).otherwise(0)
    totals = (
        counts.where(hour.between(first_hour, last_hour))
        .groupBy("hour")
        .agg(F.sum("queries").alias("queries"))
        .withColumn("hour_of_same_day", explode(hours_in_day))
        .groupBy(col("hour_of_same_day").alias("hour"))
        .agg(F.sum(queries_in_hour).alias("total"))
        .where(hour.between(first_hour, last_hour))
    )
    ratio_to_median = try_divide("total", "usual")
    hours_of_week = (
        totals.select(
            time_of_day.alias("time_of_day"), weekday.alias("weekday"), "total"
        )
        .withColumn("usual", median("total").over(Window.partitionBy("time_of_day")))
        .withColumn(
            "factor", median(ratio_to_median).over(Window.partitionBy("weekday"))
        )
        .drop("total")
        .distinct()
        .collect()
    )
    hourly_medians = {row.time_of_day: row.usual for row in hours_of_week}
    factors = {
        row.weekday: row.factor for row in hours_of_week if row.factor is not None
    }
    weekday_factors = [factors.get(day, 1.0) if by_weekday else 1.0 for day in range(7)]
    return [
        factor * hourly_medians.get(index, 0.0)
        for factor in weekday_factors
        for index in range(24)
    ]


def forecast_volume(log: Records) -> DataFrame:
    """Return actual and forecast hourly query counts per database for the log's last 48 hours.

    The forecast is trained on the preceding hours. All databases share one seasonal profile, which
    is far less noisy than per-database profiles. It is scaled by each database's mean share of the
    hourly totals, which is robust to a single spike in that database.
    """
    counts = materialize(
        log.having("started_at")
        .unique("db_name", started_hour())
        .groupBy("db_name", "hour")
        .agg(count("*").alias("queries"))
    )
    first_hour, last_hour = counts.agg(
        zeroifnull(F.min("hour")), zeroifnull(F.max("hour"))
    ).first()
    cutoff_hour = last_hour - FORECAST_HOURS
    training = counts.where(col("hour") <= cutoff_hour)
    seasonality = get(
        lit(estimate_weekly_seasonality(training, first_hour, cutoff_hour)),
        pmod("hour", WEEK_HOURS),
    )

    totals = training.groupBy("hour").agg(F.sum("queries").alias("total"))
    total_weight = totals.agg(F.sum(seasonality)).scalar()
    shares = (
        training.where(col("db_name").isNotNull())
        .join(totals, "hour")
        .groupBy("db_name")
        .agg(F.sum(seasonality * col("queries") / col("total")).alias("weighted"))
        .select(
            "db_name", zeroifnull(try_divide("weighted", total_weight)).alias("share")
        )
    )
    forecast_hours = sequence(
        lit(cutoff_hour + 1).cast("long"), lit(last_hour).cast("long")
    )
    return (
        shares.withColumn("hour", explode(forecast_hours))
        .join(counts, ["db_name", "hour"], "left")
        .select(
            "db_name",
            hour_start("hour").alias("hour_start"),
            zeroifnull("queries").alias("actual_count"),
            (col("share") * seasonality).alias("forecast_count"),
        )
    )
