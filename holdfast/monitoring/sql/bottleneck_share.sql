WITH forms AS (
    SELECT fingerprint, count(*) AS query_count, sum(latency) AS spent
    FROM ${logged_queries}
    WHERE latency IS NOT NULL
    GROUP BY 1
)
SELECT
    fingerprint,
    query_count,
    spent::DOUBLE AS total_latency_ms,
    row_number() OVER by_time AS time_rank,
    spent / nullif(sum(spent) OVER (), 0) AS time_share,
    sum(spent) OVER by_time / nullif(sum(spent) OVER (), 0) AS cumulative_share
FROM forms
WINDOW by_time AS (ORDER BY spent DESC, fingerprint NULLS LAST)
