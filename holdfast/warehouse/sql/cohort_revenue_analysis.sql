WITH members AS (
    SELECT scores.*, created_at, total_revenue::DECIMAL(18, 2) AS revenue
    FROM ${churn_scores} AS scores JOIN ${clean_users} AS people USING (user_id)
    WHERE created_at IS NOT NULL
)
SELECT
    strftime(created_at, '%Y-%m') AS cohort_month,
    plan,
    count(*) AS cohort_size,
    round(avg(revenue)::DECIMAL(28, 8), 2)::DOUBLE AS avg_revenue,
    sum(revenue)::DOUBLE AS total_revenue,
    round(avg(churn_score::DECIMAL(18, 2))::DECIMAL(28, 9), 2)::DOUBLE AS avg_churn_score,
    count(*) FILTER (segment = 'Churned') AS churned_users,
    count(*) FILTER (segment = 'Active') AS active_users,
    round((100 * churned_users / cohort_size)::DECIMAL(28, 9), 2)::DOUBLE AS churn_rate_pct
FROM members
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
