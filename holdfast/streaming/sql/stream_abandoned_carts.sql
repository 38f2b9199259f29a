SELECT event_id, user_id, session_id, event_ts
FROM ${stream_event_dedup} AS cart
WHERE event_type = 'add_to_cart'
    AND user_id IS NOT NULL
    AND event_ts + INTERVAL 24 HOUR < (SELECT max(created_at) FROM orders_raw)
    AND NOT EXISTS (
        FROM orders_raw
        WHERE orders_raw.user_id = cart.user_id
            AND created_at BETWEEN event_ts AND event_ts + INTERVAL 24 HOUR
    )
