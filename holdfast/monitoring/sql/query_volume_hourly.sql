WITH queries AS ${logged_queries},
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM queries
)
SELECT
    hour_start,
    count(query_id) AS query_count,
    count(DISTINCT fingerprint) AS fingerprint_count,
    count(DISTINCT connection_id) AS connection_count
FROM hours LEFT JOIN queries USING (hour_start)
GROUP BY 1
