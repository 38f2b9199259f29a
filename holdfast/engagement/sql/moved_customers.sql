SELECT
    user_id,
    segment,
    recency_days,
    revenue_at_risk,
    first(user_id) OVER freshest_first AS current_user_id,
    first(segment) OVER freshest_first AS current_segment,
    first(recency_days) OVER freshest_first AS current_recency_days,
    group_size
FROM ${revenue_at_risk} JOIN ${linked_accounts} USING (user_id)
WINDOW freshest_first AS (PARTITION BY group_id ORDER BY recency_days, user_id)
QUALIFY segment IN ('High Risk', 'Churned') AND current_segment IN ('Active', 'At Risk')
