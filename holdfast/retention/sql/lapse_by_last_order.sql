WITH buyers AS (
    SELECT *, delivered_at::DATE - order_date AS waited
    FROM ${backtest_outcomes} JOIN ${counted_orders} USING (user_id)
    WHERE order_date <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, order_id DESC) = 1
),
traits AS (
    SELECT
        lapsed,
        unnest(['status', 'delivery', 'discount', 'category', 'payment_method']) AS trait,
        unnest([
            status,
            CASE WHEN waited BETWEEN 0 AND 5 THEN 'prompt' WHEN waited > 5 THEN 'slow' END,
            CASE sign(discount_pct) WHEN 0 THEN 'none' WHEN 1 THEN 'some' END,
            category,
            payment_method
        ]) AS value
    FROM buyers
)
SELECT
    trait,
    value,
    count(*) AS user_count,
    count(*) FILTER (lapsed) AS lapsed_users,
    lapsed_users / user_count AS lapse_rate,
    lapse_rate / (SELECT nullif(avg(lapsed::INTEGER), 0) FROM buyers) AS relative_risk
FROM traits
GROUP BY 1, 2
