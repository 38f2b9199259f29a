SELECT
    user_id,
    count(*) AS total_events,
    count(DISTINCT session_id) AS total_sessions,
    coalesce(sum(duration_sec), 0) AS total_time_sec,
    count(*) FILTER (event_type = 'purchase') AS purchase_events,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_events,
    count(*) FILTER (event_type = 'page_view') AS pageview_events,
    max(event_ts)::DATE AS last_event_date
FROM ${stream_event_dedup}
WHERE user_id IS NOT NULL
GROUP BY 1
