SELECT
    global_priority_rank AS rank, user_id, name, email, first.plan, first.country, segment,
    churn_score, total_revenue, revenue_at_risk, potential_recovery_value, recommended_action,
    recency_days, frequency, avg_order_value, revenue_tier
FROM (
    SELECT * FROM revenue_at_risk
    WHERE recommended_action NOT IN ('{UPSELL}', '{IGNORE}')
    ORDER BY global_priority_rank
    LIMIT {ACTION_LIST_LENGTH}
) AS first
JOIN users_clean USING (user_id)
ORDER BY rank
