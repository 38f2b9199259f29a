WITH centred AS (
    SELECT hour_start, p95_latency_ms, median(p95_latency_ms) OVER () AS median_p95_ms
    FROM ${latency_stats_hourly}
)
SELECT
    *,
    median(abs(p95_latency_ms - median_p95_ms)) OVER () AS mad_ms,
    round(abs(p95_latency_ms - median_p95_ms) - 3 * mad_ms, 7) > 0 AS is_anomaly
FROM centred
