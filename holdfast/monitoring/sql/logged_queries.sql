SELECT DISTINCT
    *,
    date_trunc('hour', started_at) AS hour_start,
    latency_ms::DECIMAL(24, 6) AS latency
FROM query_log
