SELECT
    cohort_month,
    scores.plan,
    count(*) AS cohort_size,
    round(avg(round(scores.total_revenue * 100))) / 100 AS avg_revenue,
    sum(round(scores.total_revenue * 100)) / 100 AS total_revenue,
    round(avg(round(churn_score * 100))) / 100 AS avg_churn_score,
    count(*) FILTER (WHERE segment = '{CHURNED}') AS churned_users,
    count(*) FILTER (WHERE segment = '{ACTIVE}') AS active_users,
    round(1e4 * count(*) FILTER (WHERE segment = '{CHURNED}') / count(*)) / 100 AS churn_rate_pct
FROM churn_scores AS scores
JOIN user_features USING (user_id)
WHERE cohort_month IS NOT NULL
GROUP BY cohort_month, scores.plan
ORDER BY cohort_month, scores.plan NULLS FIRST
