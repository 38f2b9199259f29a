SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'users_raw' AS table_name, user_id AS key_value FROM users_raw
    UNION ALL SELECT 'orders_raw', order_id FROM orders_raw
    UNION ALL SELECT 'events_raw', event_id FROM events_raw
)
GROUP BY ALL
HAVING copies > 1
