WITH viewed AS (
    SELECT
        *,
        min(event_ts) FILTER (event_type = 'page_view') OVER (PARTITION BY session_id) AS view_at
    FROM events_raw
    WHERE session_id IS NOT NULL AND event_ts IS NOT NULL
),
sessions AS (
    SELECT
        strftime(min(event_ts), '%Y-%m') AS session_month,
        first(platform ORDER BY event_ts, event_id) AS platform,
        min(view_at) AS view_at,
        min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= view_at) AS cart_at,
        max(event_ts) FILTER (event_type = 'purchase') AS purchase_at
    FROM viewed
    GROUP BY session_id
)
SELECT
    session_month,
    platform,
    count(*) AS session_count,
    count(view_at) AS viewed_count,
    count(cart_at) AS carted_count,
    count(*) FILTER (purchase_at >= cart_at) AS purchased_count,
    purchased_count / nullif(viewed_count, 0) AS conversion_rate
FROM sessions
GROUP BY 1, 2
