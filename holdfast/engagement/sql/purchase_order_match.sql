SELECT
    order_id,
    orders.user_id,
    event_id,
    session_id,
    platform,
    (epoch_us(event_ts) - epoch_us(created_at)) / 1e6 AS offset_sec
FROM ${counted_orders} AS orders
LEFT JOIN events_raw
    ON events_raw.user_id = orders.user_id
    AND event_type = 'purchase'
    AND event_ts BETWEEN created_at - INTERVAL 10 MINUTE AND created_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY abs(offset_sec), event_ts, event_id) = 1
