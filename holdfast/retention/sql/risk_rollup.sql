SELECT
    grouping(plan, country, channel)::INTEGER AS rolled_up,
    plan,
    country,
    channel,
    count(*) AS customer_count,
    count(*) FILTER (segment = 'Churned') AS churned_users,
    sum(total_revenue) AS total_revenue,
    sum(revenue_at_risk) AS total_revenue_at_risk,
    avg(churn_score) AS avg_churn_score
FROM ${revenue_at_risk} JOIN (SELECT user_id, channel FROM ${clean_users}) USING (user_id)
GROUP BY CUBE (plan, country, channel)
HAVING count(*) > 0
