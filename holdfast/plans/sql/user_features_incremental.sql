WITH merged_users AS ${upsert_users},
merged_orders AS ${upsert_orders},
merged_events AS ${append_events}
FROM (
    WITH users_raw AS (FROM merged_users),
    orders_raw AS (FROM merged_orders),
    events_raw AS (FROM merged_events)
    FROM ${user_features}
)
