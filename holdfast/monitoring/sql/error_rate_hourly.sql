SELECT
    hour_start,
    count(*) AS query_count,
    count(error_code) AS error_count,
    error_count / query_count AS error_rate,
    first(error_code ORDER BY occurrences DESC, error_code) AS top_error_code
FROM (
    SELECT *, count(error_code) OVER (PARTITION BY hour_start, error_code) AS occurrences
    FROM ${logged_queries}
)
WHERE hour_start IS NOT NULL
GROUP BY 1
