SELECT
    segment,
    count(*) AS user_count,
    count(*) FILTER (lapsed) AS lapsed_users,
    lapsed_users / user_count AS lapse_rate,
    avg(churn_score) AS avg_churn_score,
    sum(total_revenue) AS earlier_revenue,
    sum(later_revenue) AS later_revenue
FROM ${backtest_outcomes}
GROUP BY 1
