SELECT
    user_id, name, email, scores.plan, scores.country, total_revenue, frequency, avg_order_value,
    recency_days, total_events, churn_score, segment, revenue_rank
FROM vip_ranks
JOIN churn_scores AS scores USING (user_id)
JOIN users_clean USING (user_id)
ORDER BY revenue_rank, user_id
