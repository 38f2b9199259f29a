SELECT
    fingerprint,
    count(*) FILTER (NOT recent) AS baseline_count,
    count(*) FILTER (recent) AS recent_count,
    (median(latency) FILTER (NOT recent))::DOUBLE AS baseline_median_ms,
    (median(latency) FILTER (recent))::DOUBLE AS recent_median_ms,
    if(baseline_median_ms > 0, recent_median_ms / baseline_median_ms, NULL) AS slowdown,
    coalesce(slowdown >= 2, false) AS is_regression
FROM (
    SELECT *, started_at::DATE > max(started_at::DATE) OVER () - 7 AS recent FROM ${logged_queries}
)
WHERE error_code IS NULL AND fingerprint IS NOT NULL AND latency IS NOT NULL
GROUP BY 1
HAVING baseline_count >= 10 AND recent_count >= 10
