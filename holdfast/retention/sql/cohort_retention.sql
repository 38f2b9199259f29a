WITH members AS (
    SELECT
        user_id,
        date_trunc('month', created_at) AS cohort,
        count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM ${clean_users}
),
cells AS (
    SELECT
        strftime(cohort, '%Y-%m') AS cohort_month,
        date_diff('month', cohort, order_date)::INTEGER AS month_offset,
        cohort_size,
        count(DISTINCT user_id) AS buyers,
        buyers / cohort_size AS retention_rate,
        coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM members JOIN ${counted_orders} USING (user_id)
    WHERE order_date >= cohort
    GROUP BY 1, 2, 3
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
        AS cumulative_revenue_per_user
FROM cells
