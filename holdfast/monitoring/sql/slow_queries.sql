SELECT
    query_id, started_at, db_name, fingerprint, sql_text, latency_ms, error_code,
    round(quantile_cont(latency_ms, 0.95) OVER (), 4) AS threshold_ms
FROM ${logged_queries}
QUALIFY latency_ms >= threshold_ms
