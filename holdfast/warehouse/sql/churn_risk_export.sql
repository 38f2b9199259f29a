SELECT
    nullif(user_id, '') AS user_id, nullif(plan, '') AS plan, country,
    total_revenue, recency_days, frequency, avg_order_value, total_events, days_since_event,
    recency_score, frequency_score, monetary_score, activity_score, churn_score, segment,
    revenue_at_risk, potential_recovery_value, rank AS global_priority_rank, revenue_tier,
    recommended_action, nullif(name, '') AS name, email
FROM ${churn_risk_users}
JOIN (SELECT user_id, total_events, days_since_event FROM ${user_features}) USING (user_id)
JOIN (SELECT user_id, COLUMNS('y_score$') FROM ${churn_scores}) USING (user_id)
ORDER BY rank
