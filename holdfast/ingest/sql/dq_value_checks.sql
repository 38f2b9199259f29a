WITH people AS (SELECT DISTINCT * FROM users_raw),
counts AS (
    SELECT
        'users_raw' AS table_name,
        count(*) AS checked,
        MAP {
            'missing_signup': count(*) FILTER (created_at IS NULL),
            'bad_active_flag': count(*) FILTER (is_active NOT IN (0, 1))
        } AS broken
    FROM people
    UNION ALL
    SELECT
        'orders_raw',
        count(*),
        MAP {
            'misspelt_status': count(*) FILTER (
                lower(trim(status, ' ')) IN ('completed', 'returned', 'cancelled')
                AND lower(trim(status, ' ')) <> status
            ),
            'missing_order_date': count(*) FILTER (orders.created_at IS NULL),
            'missing_net_amount': count(*) FILTER (net_amount IS NULL),
            'negative_net_amount': count(*) FILTER (net_amount < 0),
            'order_before_signup': count(*) FILTER (orders.created_at < people.created_at)
        }
    FROM (SELECT DISTINCT * FROM orders_raw) AS orders LEFT JOIN people USING (user_id)
    UNION ALL
    SELECT
        'events_raw',
        count(*),
        MAP {
            'misspelt_event_type': count(*) FILTER (
                lower(trim(event_type, ' ')) IN ('purchase', 'add_to_cart', 'page_view')
                AND lower(trim(event_type, ' ')) <> event_type
            ),
            'missing_event_ts': count(*) FILTER (event_ts IS NULL),
            'negative_duration': count(*) FILTER (duration_sec < 0)
        }
    FROM (SELECT DISTINCT * FROM events_raw)
)
SELECT
    unnest(map_keys(broken)) AS rule_name,
    table_name,
    checked,
    unnest(map_values(broken)) AS violations
FROM counts
