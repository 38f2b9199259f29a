SELECT
    user_id, name, email, plan, country, total_revenue, recency_days, churn_score,
    revenue_at_risk, potential_recovery_value, recommended_action
FROM ${named_risks}
WHERE recommended_action = 'Win_Back'
ORDER BY potential_recovery_value DESC, user_id
LIMIT 500
