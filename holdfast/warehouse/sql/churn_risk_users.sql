SELECT
    global_priority_rank AS rank, user_id, name, email, plan, country, segment, churn_score,
    total_revenue, revenue_at_risk, potential_recovery_value, recommended_action,
    recency_days, frequency, avg_order_value, revenue_tier
FROM ${named_risks}
WHERE recommended_action IN ('Retain', 'Retain_Urgent', 'Win_Back')
ORDER BY 1
LIMIT 100
