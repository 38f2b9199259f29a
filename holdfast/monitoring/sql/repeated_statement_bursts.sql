WITH marked AS (
    SELECT *, started_at > lag(started_at) OVER client + INTERVAL 1 SECOND AS opens
    FROM ${logged_queries}
    WHERE connection_id IS NOT NULL AND fingerprint IS NOT NULL AND started_at IS NOT NULL
    WINDOW client AS (PARTITION BY connection_id, fingerprint ORDER BY started_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY connection_id, fingerprint ORDER BY started_at)
            AS run
    FROM marked
)
SELECT
    connection_id,
    fingerprint,
    min(started_at) AS burst_start,
    max(started_at) AS burst_end,
    count(*) AS query_count,
    sum(latency)::DOUBLE AS total_latency_ms
FROM numbered
GROUP BY connection_id, fingerprint, run
HAVING query_count >= 10
