"""Service level objective (SLO) compliance and remaining error budget per database."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date

from holdfast.functions.clock import to_date
from holdfast.monitoring.hourly import has_failed
from holdfast.sources.tables import Records

# SLO: GOOD_PERCENT of queries succeed within LATENCY_LIMIT_MS over a rolling BUDGET_DAYS window.
BUDGET_DAYS = 7
GOOD_PERCENT = 95
LATENCY_LIMIT_MS = 1000


def error_budget_usage(
    log: Records, slo_percent: float = GOOD_PERCENT, limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Compare SLO violations with the error budget per database and day.

    A ``burn_rate`` of 1 consumes exactly the budget. ``budget_left`` is the fraction remaining
    over a rolling seven-day window, and is negative when the SLO is breached.
    """
    is_slow = (~has_failed() & (col("latency_ms") > limit_ms)).alias("too_slow")
    daily_counts = (
        log.having("started_at")
        .unique(
            "db_name", to_date("started_at").alias("query_date"), has_failed(), is_slow
        )
        .groupBy("db_name", "query_date")
        .agg(
            count("*").alias("query_count"),
            count_if("failed").alias("error_count"),
            count_if("too_slow").alias("too_slow_count"),
        )
    )

    def burn_rate(violations: Column, total: Column) -> Column:
        return violations * 100 / (total * (100 - slo_percent))

    db_window = Window.partitionBy("db_name").orderBy(unix_date("query_date"))
    window = db_window.rangeBetween(1 - BUDGET_DAYS, 0)
    violations = col("error_count") + col("too_slow_count")
    total = col("query_count")
    return daily_counts.withColumns(
        {
            "burn_rate": burn_rate(violations, total),
            "budget_left": 1
            - burn_rate(F.sum(violations).over(window), F.sum(total).over(window)),
        }
    )
