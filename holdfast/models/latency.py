"""Predict a query's latency from its fingerprint and the number of rows it scanned.

On a log scale, latency is a per-fingerprint intercept plus a shared slope times the rows scanned
relative to the fingerprint's mean. Queries blocked by a lock have separate intercepts and a
separate slope. Rare fingerprints are shrunk towards the pooled estimate, and unseen ones fall back
to it. Fitting needs only a few sums per fingerprint, so it takes one pass at any cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.clock import to_date
from holdfast.monitoring.hourly import has_failed
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records

TEST_DAYS = 3

# Prior weight of the pooled estimate, in queries per fingerprint.
_PRIOR_QUERIES = 1.0
_LARGEST_LOG_LATENCY = 50.0


def predict_latencies(log: Records) -> DataFrame:
    """Predict latency for successful queries in the last three days, training on earlier ones."""
    last_day = log.frame.agg(to_date(F.max("started_at"))).first()[0]
    is_test = datediff(lit(last_day), to_date("started_at")) < TEST_DAYS
    is_blocked = col("blocked_by").isNotNull()
    successful_queries = log.where(
        ~has_failed() & (col("latency_ms") > 0)
    ).with_columns(
        form=xxhash64("fingerprint", is_blocked),
        blocked=is_blocked,
        work=when(col("rows_scanned") >= 0, log1p("rows_scanned")),
    )
    training = successful_queries.where(~is_test)
    test = successful_queries.where(is_test)
    columns = ("form", "blocked", "work", "latency_ms")

    log_latency = F.log("latency_ms")
    fingerprint_stats = materialize(
        training.unique(*columns)
        .groupBy("form", "blocked")
        .agg(
            count("*").alias("queries"),
            avg(log_latency).alias("form_time"),
            avg("work").alias("form_work"),
            regr_sxx(log_latency, "work").alias("sxx"),
            regr_sxy(log_latency, "work").alias("sxy"),
        )
    )
    pooled_stats = fingerprint_stats.groupBy("blocked").agg(
        _weighted_mean("form_time").alias("overall_time"),
        _weighted_mean("form_work").alias("overall_work"),
        (F.sum("sxy") / (F.sum("sxx") + 1)).alias("slope"),
    )

    def scan_effect(log_rows_col: str, baseline: Column) -> Column:
        return zeroifnull(col("slope") * (col(log_rows_col) - baseline))

    pooled_estimate = zeroifnull("overall_time") + scan_effect(
        "form_work", col("overall_work")
    )
    fingerprint_weight = col("queries") / (col("queries") + _PRIOR_QUERIES)
    intercept = pooled_estimate + zeroifnull(
        fingerprint_weight * (col("form_time") - pooled_estimate)
    )
    expected = intercept + scan_effect("work", coalesce("form_work", "overall_work"))
    limit = lit(_LARGEST_LOG_LATENCY)
    return (
        lookup_join(
            test.unique(*columns),
            fingerprint_stats.drop("blocked"),
            ["form"],
            "left",
            test.frame,
        )
        .join(broadcast(pooled_stats), "blocked", "left")
        .where(lit(not fingerprint_stats.isEmpty()))
        .select(
            "query_id",
            "latency_ms",
            exp(greatest(-limit, least(expected, limit))).alias("expected_latency_ms"),
        )
    )


def _weighted_mean(column: str) -> Column:
    weight = when(col(column).isNotNull(), col("queries"))
    return F.sum(col(column) * weight) / F.sum(weight)
