WITH objects (object_name, revenues) AS (
    SELECT 'orders_clean', list(net_amount) FROM (SELECT DISTINCT * FROM orders_raw)
    UNION ALL SELECT 'user_features', list(total_revenue) FROM ${user_features}
    UNION ALL SELECT 'churn_scores', list(total_revenue) FROM ${churn_scores}
    UNION ALL SELECT 'revenue_at_risk', list(total_revenue) FROM ${revenue_at_risk}
    UNION ALL SELECT 'churn_risk_users', list(total_revenue) FROM ${churn_risk_users}
    UNION ALL SELECT 'vip_customers', list(total_revenue) FROM ${vip_customers}
    UNION ALL SELECT 'reengagement_targets', list(total_revenue) FROM ${reengagement_targets}
    UNION ALL SELECT 'revenue_loss_summary', list(total_revenue) FROM ${revenue_loss_summary}
    UNION ALL SELECT 'cohort_revenue_analysis', list(total_revenue) FROM ${cohort_revenue_analysis}
)
SELECT
    object_name,
    coalesce(len(revenues), 0) AS row_count,
    coalesce(list_sum(revenues), 0) AS total_revenue
FROM objects
UNION ALL SELECT 'users_clean', count(DISTINCT user_id), NULL FROM users_raw
UNION ALL SELECT 'events_clean', count(DISTINCT event_id), NULL FROM events_raw
