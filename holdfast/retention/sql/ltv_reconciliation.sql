SELECT
    plan,
    channel,
    count(*) AS user_count,
    count(reported_ltv) AS compared_users,
    coalesce(sum(reported_ltv), 0) AS reported_total,
    coalesce(sum(total_revenue) FILTER (reported_ltv IS NOT NULL), 0) AS observed_total,
    avg(abs(reported_ltv - total_revenue)) AS mean_abs_gap,
    median(reported_ltv - total_revenue) AS median_gap,
    count(*) FILTER (is_active = 1 AND segment = 'Churned') AS flagged_active_churned,
    count(*) FILTER (is_active = 0 AND segment = 'Active') AS flagged_inactive_active
FROM ${user_features} LEFT JOIN (SELECT user_id, segment FROM ${churn_scores}) USING (user_id)
GROUP BY ALL
