"""Identify database bottlenecks: slow queries, expensive fingerprints and heavily used tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
)

from holdfast.functions.exact import from_hundredths
from holdfast.monitoring.hourly import has_failed, latency_hundredths
from holdfast.operators.quantiles import percentile_amount
from holdfast.operators.running import with_running_totals
from holdfast.operators.selection import overall_percentiles
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records

SLOW_PERCENTILE = 95
SLOWEST_RUNS = 3


def slow_threshold(log: Records) -> Column:
    """Return the slow-query threshold, an exact latency percentile over the whole log.

    The log is scanned once to count queries per latency; the percentile is computed from those.
    """
    latencies = log.having("latency_ms").distinct(latency_hundredths())
    counts = materialize(latencies.groupBy("latency").count())
    threshold = overall_percentiles(
        counts, "latency", [], SLOW_PERCENTILE, "count"
    ).get(())
    return percentile_amount(lit(threshold).cast("long"))


def list_slow_queries(log: Records, threshold: Column) -> DataFrame:
    """Return the queries with latency at or above the threshold.

    The filter is pushed down to the scan, so only the SQL text of slow queries is shuffled.
    """
    return (
        log.where(col("latency_ms") >= threshold)
        .unique(
            "started_at",
            "db_name",
            "fingerprint",
            "sql_text",
            "latency_ms",
            "error_code",
        )
        .withColumn("threshold_ms", threshold)
    )


def slowest_runs(log: Records, top_n: int = SLOWEST_RUNS) -> DataFrame:
    """Return the ``top_n`` slowest executions per fingerprint, breaking ties by lowest query ID.

    Spark selects each input partition's top N before shuffling, so only those candidates are
    deduplicated, rather than the whole log with its SQL text.
    """
    slowest_first = (desc("latency_ms"), asc("query_id"))
    detail_cols = ("query_id", "started_at", "latency_ms", "sql_text")
    partition_window = Window.partitionBy("fingerprint", "split").orderBy(
        *slowest_first
    )
    candidates = (
        log.having("fingerprint", "latency_ms")
        .frame.select("fingerprint", *detail_cols, spark_partition_id().alias("split"))
        .withColumn("place", dense_rank().over(partition_window))
        .where(col("place") <= top_n)
        .select("fingerprint", *detail_cols)
        .distinct()
    )
    slow_rank = row_number().over(
        Window.partitionBy("fingerprint").orderBy(*slowest_first)
    )
    ranked = candidates.select(
        "fingerprint", slow_rank.alias("slow_rank"), *detail_cols
    )
    return ranked.where(col("slow_rank") <= top_n)


def rank_by_total_latency(log: Records) -> DataFrame:
    """Rank fingerprints by total latency, with their individual and cumulative shares."""
    fingerprint_totals = (
        log.having("latency_ms")
        .unique("fingerprint", latency_hundredths())
        .groupBy("fingerprint")
        .agg(count("*").alias("query_count"), F.sum("latency").alias("spent"))
    )
    sort_order = [desc("spent"), asc_nulls_last("fingerprint")]
    ranked = with_running_totals(
        fingerprint_totals, sort_order, time_rank=lit(1), so_far=col("spent")
    )
    return ranked.select(
        "fingerprint",
        "query_count",
        from_hundredths("spent").alias("total_latency_ms"),
        "time_rank",
        try_divide("spent", "so_far_overall").alias("time_share"),
        try_divide("so_far", "so_far_overall").alias("cumulative_share"),
    )


def referenced_tables() -> Column:
    """Return the distinct, non-null table names referenced by a query."""
    return array_distinct(array_compact("table_names"))


def table_load(log: Records) -> DataFrame:
    """Aggregate queries, errors, lock waits and latency per table.

    Each query's latency is split evenly across the tables it references.
    """
    count_aggs = {
        "query_count": count("*"),
        "error_count": count_if("failed"),
        "blocked_count": count("blocked_by"),
    }
    return (
        log.having("table_names")
        .unique(
            "db_name", "table_names", has_failed(), "blocked_by", latency_hundredths()
        )
        .groupBy("db_name", "table_names")
        .agg(
            F.sum("latency").alias("spent"),
            *[expr.alias(name) for name, expr in count_aggs.items()],
        )
        .withColumn("tables", referenced_tables())
        .withColumn("table_name", explode("tables"))
        .groupBy("db_name", "table_name")
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            F.sum(from_hundredths("spent") / array_size("tables")).alias(
                "attributed_latency_ms"
            ),
        )
    )
