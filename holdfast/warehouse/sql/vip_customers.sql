SELECT
    user_id, name, email, plan, country, total_revenue, frequency, avg_order_value,
    recency_days, total_events, churn_score, segment,
    dense_rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM ${named_risks}
WHERE segment = 'Active' AND total_revenue >= (SELECT round(p85_revenue, 4) FROM ${score_stats})
ORDER BY revenue_rank, user_id
