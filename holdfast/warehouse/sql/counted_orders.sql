SELECT DISTINCT *, created_at::DATE AS order_date, net_amount::DECIMAL(18, 2) AS revenue
FROM orders_raw
WHERE status IN ('completed', 'returned', 'cancelled')
