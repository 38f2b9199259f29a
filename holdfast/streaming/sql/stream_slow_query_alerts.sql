WITH measured AS (
    SELECT *, logged_at::DATE AS day FROM ${logged_queries} WHERE latency IS NOT NULL
),
baselines AS (
    SELECT fingerprint, day + 1 AS day, count(*) AS baseline_count, sum(latency) AS spent
    FROM measured
    GROUP BY 1, 2
)
SELECT
    query_id, logged_at, fingerprint, latency_ms, baseline_count,
    spent / baseline_count AS baseline_avg_ms
FROM measured JOIN baselines USING (fingerprint, day)
WHERE baseline_count >= 5 AND spent > 0 AND latency * baseline_count >= 10 * spent
