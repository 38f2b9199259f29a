WITH features AS ${user_features}
SELECT
    ${snapshot_date} AS snapshot_date,
    count(*) AS scored_users,
    quantile_cont(recency_days, 0.95) AS p95_recency,
    quantile_cont(frequency, 0.95) AS p95_frequency,
    quantile_cont(total_revenue, 0.95) AS p95_revenue,
    quantile_cont(total_events, 0.95) AS p95_events,
    (SELECT quantile_cont(total_revenue, 0.85) FROM features WHERE total_revenue > 0) AS p85_revenue
FROM features
WHERE recency_days < 9999
