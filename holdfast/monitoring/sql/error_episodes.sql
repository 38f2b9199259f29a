WITH bad_hours AS (
    SELECT
        db_name,
        hour_start,
        count(*) AS queries,
        count(error_code) AS errors,
        list(fingerprint) FILTER (error_code IS NOT NULL) AS failing,
        hour_start - to_hours(row_number() OVER (PARTITION BY db_name ORDER BY hour_start)) AS run
    FROM ${logged_queries}
    WHERE hour_start IS NOT NULL
    GROUP BY 1, 2
    HAVING errors * 10 >= queries
)
SELECT
    db_name,
    min(hour_start) AS episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    sum(queries)::BIGINT AS query_count,
    sum(errors)::BIGINT AS error_count,
    len(list_distinct(flatten(list(failing)))) AS failed_fingerprints
FROM bad_hours
GROUP BY db_name, run
