WITH records AS (
    SELECT
        'orders_raw' AS table_name,
        user_id,
        created_at AS seen_at,
        if(status IN ('completed', 'returned', 'cancelled'), coalesce(net_amount, 0), 0) AS revenue
    FROM (SELECT DISTINCT * FROM orders_raw)
    UNION ALL
    SELECT 'events_raw', user_id, event_ts, NULL FROM (SELECT DISTINCT * FROM events_raw)
)
SELECT
    table_name,
    user_id,
    count(*) AS row_count,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    sum(revenue::DECIMAL(18, 2))::DOUBLE AS lost_revenue
FROM records ANTI JOIN users_raw USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
