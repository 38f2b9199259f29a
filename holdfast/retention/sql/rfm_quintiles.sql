SELECT
    user_id,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_grade,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS frequency_grade,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // n)::INTEGER AS monetary_grade,
    concat(recency_grade, frequency_grade, monetary_grade) AS rfm_code
FROM (SELECT *, count(*) OVER () AS n FROM ${user_features} WHERE recency_days < 9999)
