WITH days AS (
    SELECT
        db_name,
        started_at::DATE AS query_date,
        count(*) AS query_count,
        count(error_code) AS error_count,
        count(*) FILTER (error_code IS NULL AND latency_ms > 1000) AS too_slow_count
    FROM ${logged_queries}
    WHERE started_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    (error_count + too_slow_count) / query_count / 0.05 AS burn_rate,
    1 - sum(error_count + too_slow_count) OVER week / sum(query_count) OVER week / 0.05
        AS budget_left
FROM days
WINDOW week AS (PARTITION BY db_name ORDER BY query_date RANGE INTERVAL 6 DAY PRECEDING)
