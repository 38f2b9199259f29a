SELECT
    hour_start,
    count(*) AS measured_count,
    avg(latency_ms) AS avg_latency_ms,
    quantile_cont(latency_ms, 0.50) AS p50_latency_ms,
    quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
    quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
    max(latency_ms) AS max_latency_ms
FROM ${logged_queries}
WHERE hour_start IS NOT NULL AND latency_ms IS NOT NULL
GROUP BY 1
