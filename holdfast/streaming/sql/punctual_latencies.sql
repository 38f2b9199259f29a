-- The exact columns of the hourly metrics, and the sorted latencies behind their estimates.
SELECT
    hour_start,
    count(*) FILTER (NOT late) AS query_count,
    count(error_code) FILTER (NOT late) AS error_count,
    count(*) FILTER (late) AS late_count,
    avg(latency_ms) FILTER (NOT late) AS avg_latency_ms,
    max(latency_ms) FILTER (NOT late) AS max_latency_ms,
    list(latency_ms ORDER BY latency_ms) FILTER (NOT late AND latency_ms IS NOT NULL) AS latencies
FROM (SELECT *, logged_at > hour_start + INTERVAL 70 MINUTE AS late FROM ${logged_queries})
WHERE hour_start IS NOT NULL
GROUP BY 1
