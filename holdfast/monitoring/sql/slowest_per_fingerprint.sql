SELECT
    fingerprint,
    (row_number() OVER (PARTITION BY fingerprint ORDER BY latency_ms DESC, query_id))::INTEGER
        AS slow_rank,
    query_id, started_at, latency_ms, sql_text
FROM ${logged_queries}
WHERE fingerprint IS NOT NULL AND latency_ms IS NOT NULL
QUALIFY slow_rank <= 3
