SELECT
    started_at::DATE AS query_date,
    db_name,
    count(*) AS query_count,
    count(error_code) AS error_count,
    count(error_code) / count(*) AS error_rate,
    count(DISTINCT fingerprint) AS fingerprint_count,
    avg(latency_ms) AS avg_latency_ms,
    quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
    count(*) FILTER (query_id IN (SELECT query_id FROM ${slow_queries})) AS slow_count
FROM ${logged_queries}
WHERE started_at IS NOT NULL
GROUP BY 1, 2
