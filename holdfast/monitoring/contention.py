"""Query concurrency and lock contention reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    sequence,
    struct,
    when,
)

from holdfast.functions.clock import HOUR, MINUTE, from_micros, hour_start, to_micros
from holdfast.functions.exact import floor_div
from holdfast.operators.graphs import find_roots
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records


def concurrency(log: Records) -> DataFrame:
    """Compute the running query count, peak concurrency and busy time per database and hour.

    Uses a two-level sweep line over start and end events. Each minute's peak is computed relative
    to its starting concurrency, then offset by the running total within the hour. This limits
    each sort to the distinct timestamps of one minute.
    """
    minute_window = Window.partitionBy("db_name", "minute").orderBy("at")
    minute_stats = (
        _concurrency_deltas(log)
        .withColumn("minute", floor_div(col("at"), MINUTE))
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("db_name", "minute")
        .agg(
            _earliest_peak(),
            *[F.sum(name).alias(name) for name in ("change", "starts", "busy")]
        )
    )
    hour_window = Window.partitionBy("db_name", "hour").orderBy("minute")
    offset = F.sum("change").over(hour_window) - col("change")
    return (
        minute_stats.withColumn("hour", floor_div(col("minute"), HOUR // MINUTE))
        .withColumns(
            {"level": offset + col("peak.level"), "at": -col("peak.earliness")}
        )
        .groupBy("db_name", "hour")
        .agg(
            _earliest_peak(),
            F.sum("starts").alias("starts"),
            F.sum("busy").alias("busy"),
        )
        .select(
            "db_name",
            hour_start("hour").alias("hour_start"),
            col("starts").alias("running_queries"),
            col("peak.level").alias("peak_running"),
            from_micros(-col("peak.earliness")).alias("peak_at"),
            (col("busy") / 1000).alias("busy_ms"),
        )
    )


def _earliest_peak() -> Column:
    return F.max(struct("level", (-col("at")).alias("earliness"))).alias("peak")


def _concurrency_deltas(log: Records) -> DataFrame:
    """Return the net ``change`` in running queries per database and timestamp.

    Query intervals are split at hour boundaries so each hour can be processed independently.
    """
    start = to_micros("started_at")
    queries = (
        log.having("started_at")
        .where(col("latency_ms") > 0)
        .unique(
            "db_name",
            start.alias("start"),
            (start + rint(col("latency_ms") * 1000).cast("long")).alias("end"),
        )
    )
    hours = sequence(floor_div(col("start"), HOUR), floor_div(col("end") - 1, HOUR))
    intervals = queries.withColumn("hour", explode(hours)).select(
        "db_name",
        greatest("start", col("hour") * HOUR).alias("start"),
        least("end", (col("hour") + 1) * HOUR).alias("end"),
    )
    is_start = col("side") == 0
    return (
        intervals.select("*", posexplode(array("start", "end")).alias("side", "at"))
        .groupBy(
            "db_name", "at", (~is_start & (col("at") % HOUR == 0)).alias("closes_hour")
        )
        .agg(
            F.sum(when(is_start, 1).otherwise(-1)).alias("change"),
            count_if(is_start).alias("starts"),
            F.sum(when(is_start, col("end") - col("start"))).alias("busy"),
        )
        .where(~col("closes_hour"))
    )


def lock_chains(log: Records) -> DataFrame:
    """Return each blocked query with the root blocker of its lock wait chain.

    The outcome is ``resolved``, ``missing`` (the root blocker is not in the log) or ``cycle``.
    """
    wait_edges = log.having("blocked_by").unique("blocked_by").toDF("node", "parent")
    chains = find_roots(wait_edges)

    blocked_counts = chains.where(col("root").isNotNull()).groupBy("root").count()
    unblocked = log.frame.where(col("blocked_by").isNull()).select(
        col("query_id").alias("root"), "fingerprint", lit(True).alias("logged")
    )
    blockers = lookup_join(
        unblocked, blocked_counts.select("root"), ["root"], "left_semi"
    ).distinct()
    roots = materialize(blocked_counts.join(blockers, "root", "left"))

    outcome = when(col("root").isNull(), "cycle").when(col("logged"), "resolved")
    return lookup_join(chains, roots, ["root"], "left").select(
        col("node").alias("query_id"),
        outcome.otherwise("missing").alias("outcome"),
        col("root").alias("root_query_id"),
        "depth",
        col("fingerprint").alias("root_fingerprint"),
        col("count").alias("root_victims"),
    )
