SELECT
    user_id,
    segment,
    frequency,
    recency_days,
    avg_order_gap_days,
    recency_days / avg_order_gap_days AS overdue_ratio,
    last_order_date + ceil(avg_order_gap_days)::INTEGER AS expected_order_date,
    total_revenue
FROM ${user_features} JOIN (SELECT user_id, segment FROM ${churn_scores}) USING (user_id)
WHERE frequency >= 3
    AND avg_order_gap_days NOT IN (0, 9999)
    AND recency_days > 2 * avg_order_gap_days
