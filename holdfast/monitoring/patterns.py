"""Query pattern analysis: normalized SQL statistics and bursts of repeated queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from holdfast.functions.clock import HOUR, SECOND, from_micros, to_micros
from holdfast.functions.exact import amount_sum, from_hundredths
from holdfast.functions.text import mask_statement, normalize_statement
from holdfast.monitoring.hourly import latency_hundredths
from holdfast.operators.runs import find_runs
from holdfast.sources.tables import Records

BURST_GAP = SECOND
BURST_QUERIES = 10


def normalized_query_stats(log: Records) -> DataFrame:
    """Compute query count, fingerprint count and total latency per normalized SQL text.

    Normalization ignores literals, comments and formatting. Masking alone greatly reduces
    cardinality, so the remaining normalization runs after grouping by the masked text.
    """
    return (
        log.having("sql_text")
        .unique(
            mask_statement("sql_text").alias("masked"),
            "fingerprint",
            latency_hundredths(),
        )
        .groupBy("masked", "fingerprint")
        .agg(count("*").alias("queries"), F.sum("latency").alias("spent"))
        .groupBy(normalize_statement("masked").alias("shape"))
        .agg(
            F.sum("queries").alias("query_count"),
            count_distinct("fingerprint").alias("fingerprint_count"),
            amount_sum("spent").alias("total_latency_ms"),
        )
    )


def detect_bursts(log: Records) -> DataFrame:
    """Find runs of ten or more queries per connection and fingerprint, at most a second apart."""
    keys = ["connection_id", "fingerprint"]
    queries = (
        log.having(*keys, "started_at")
        .unique(*keys, to_micros("started_at").alias("at"), latency_hundredths())
        .withColumn("query_count", lit(1))
    )
    is_burst = col("query_count") >= BURST_QUERIES
    bursts = find_runs(
        queries, keys, "at", BURST_GAP, ["query_count", "latency"], HOUR, is_burst
    )
    return bursts.select(
        *keys,
        from_micros("start").alias("burst_start"),
        from_micros("end").alias("burst_end"),
        "query_count",
        from_hundredths("latency").alias("total_latency_ms"),
    )
