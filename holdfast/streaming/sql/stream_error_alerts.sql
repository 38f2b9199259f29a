-- For a log that arrives in order. The windows of its last ten minutes are still open.
SELECT
    time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(earlier) AS window_start,
    db_name,
    count(*) AS query_count,
    count(error_code) AS error_count,
    error_count / query_count AS error_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ${logged_queries})
GROUP BY 1, 2
HAVING error_count >= 3
    AND error_count * 10 >= query_count
    AND window_start + INTERVAL 70 MINUTE <= (SELECT max(logged_at) FROM query_log)
