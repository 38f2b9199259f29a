WITH merged_users AS ${upsert_users},
merged_orders AS ${upsert_orders},
merged_events AS ${append_events},
refreshed AS (
    WITH users_raw AS (FROM merged_users),
    orders_raw AS (FROM merged_orders),
    events_raw AS (FROM merged_events)
    FROM ${revenue_at_risk}
)
SELECT
    user_id, previous_segment, segment, churn_score, total_revenue, revenue_at_risk,
    global_priority_rank, recommended_action
FROM refreshed
LEFT JOIN (SELECT user_id, segment AS previous_segment FROM ${churn_scores}) USING (user_id)
