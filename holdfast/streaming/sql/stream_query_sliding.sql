SELECT
    time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(earlier) AS window_start,
    db_name,
    count(*) AS query_count,
    count(error_code) AS error_count,
    avg(latency_ms) AS avg_latency_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ${logged_queries})
WHERE started_at IS NOT NULL
GROUP BY 1, 2
