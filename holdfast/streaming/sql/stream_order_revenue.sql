SELECT
    created_at::DATE AS order_date,
    status,
    count(*) AS order_count,
    coalesce(sum(net_amount::DECIMAL(18, 2)), 0)::DOUBLE AS net_revenue
FROM ${upsert_orders}
GROUP BY 1, 2
