WITH counts AS (
    SELECT started_at::DATE AS day, fingerprint, count(*) AS queries
    FROM ${logged_queries}
    WHERE started_at IS NOT NULL AND fingerprint IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT
        query_date,
        fingerprint,
        coalesce(sum(queries) FILTER (day = query_date), 0) AS today,
        coalesce(sum(queries) FILTER (day < query_date), 0) AS earlier,
        sum(today) OVER (PARTITION BY query_date) AS all_today,
        sum(earlier) OVER (PARTITION BY query_date) AS all_earlier
    FROM (SELECT DISTINCT day AS query_date FROM counts) JOIN counts ON day <= query_date
    GROUP BY 1, 2
)
SELECT
    query_date,
    fingerprint,
    today::BIGINT AS query_count,
    all_today * earlier / nullif(all_earlier, 0) AS expected_count,
    CASE
        WHEN earlier = 0 THEN 'new'
        WHEN today * all_earlier >= 3 * all_today * earlier THEN 'surge'
        WHEN 3 * today * all_earlier <= all_today * earlier THEN 'drop'
    END AS anomaly_type
FROM judged
WHERE all_earlier > 0 AND greatest(today, expected_count) >= 10 AND anomaly_type IS NOT NULL
