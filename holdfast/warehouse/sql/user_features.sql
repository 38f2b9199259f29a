SELECT
    person.user_id,
    strftime(person.created_at, '%Y-%m') AS cohort_month,
    person.plan,
    person.country,
    person.channel,
    person.is_active,
    person.lifetime_value AS reported_ltv,
    buying.*,
    browsing.*
FROM ${clean_users} AS person,
LATERAL (
    SELECT
        coalesce(${snapshot_date} - max(order_date), 9999) AS recency_days,
        count(*) AS frequency,
        coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
        coalesce(avg(revenue), 0) AS avg_order_value,
        max(order_date) AS last_order_date,
        min(order_date) AS first_order_date,
        coalesce((max(order_date) - min(order_date)) / nullif(count(*) - 1, 0), 9999)
            AS avg_order_gap_days,
        count(*) FILTER (status = 'returned') AS return_count,
        count(*) FILTER (status = 'cancelled') AS cancel_count
    FROM ${counted_orders} AS own
    WHERE own.user_id = person.user_id
) AS buying,
LATERAL (
    SELECT
        count(*) AS total_events,
        count(DISTINCT session_id) AS total_sessions,
        coalesce(sum(duration_sec), 0) AS total_time_sec,
        count(*) FILTER (event_type = 'purchase') AS purchase_events,
        count(*) FILTER (event_type = 'add_to_cart') AS cart_events,
        count(*) FILTER (event_type = 'page_view') AS pageview_events,
        max(event_ts)::DATE AS last_event_date,
        coalesce(${snapshot_date} - max(event_ts)::DATE, 9999) AS days_since_event
    FROM (SELECT DISTINCT * FROM events_raw) AS own
    WHERE own.user_id = person.user_id
) AS browsing
