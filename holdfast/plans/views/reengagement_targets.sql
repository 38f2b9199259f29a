SELECT
    user_id, name, email, first.plan, first.country, total_revenue, recency_days, churn_score,
    revenue_at_risk, potential_recovery_value, recommended_action
FROM (
    SELECT * FROM revenue_at_risk
    WHERE recommended_action = '{WIN_BACK}'
    ORDER BY potential_recovery_value DESC, user_id
    LIMIT {WIN_BACK_LIST_LENGTH}
) AS first
JOIN users_clean USING (user_id)
ORDER BY potential_recovery_value DESC, user_id
