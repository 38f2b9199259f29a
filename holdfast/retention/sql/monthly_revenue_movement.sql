WITH bought AS (
    SELECT user_id, date_trunc('month', order_date) AS month, coalesce(sum(revenue), 0) AS revenue
    FROM ${known_orders}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
before AS (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM bought)
SELECT
    strftime(month, '%Y-%m') AS order_month,
    CASE
        WHEN bought.revenue IS NULL THEN 'lapsed'
        WHEN before.revenue IS NOT NULL THEN 'retained'
        WHEN month = first_month THEN 'new'
        ELSE 'reactivated'
    END AS movement,
    count(*) AS user_count,
    sum(coalesce(bought.revenue, before.revenue))::DOUBLE AS revenue
FROM bought
FULL JOIN before USING (user_id, month)
JOIN (SELECT user_id, min(month) AS first_month FROM bought GROUP BY 1) USING (user_id)
WHERE month <= (SELECT max(month) FROM bought)
GROUP BY 1, 2
