SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    category,
    count(*) AS order_count,
    count(*) FILTER (status = 'returned') AS return_count,
    count(*) FILTER (status = 'cancelled') AS cancel_count,
    coalesce(sum(revenue), 0)::DOUBLE AS counted_revenue,
    coalesce(sum(revenue) FILTER (status = 'returned'), 0)::DOUBLE AS returned_revenue,
    coalesce(sum(revenue) FILTER (status = 'cancelled'), 0)::DOUBLE AS cancelled_revenue,
    (returned_revenue + cancelled_revenue) / nullif(counted_revenue, 0) AS leakage_share
FROM ${known_orders}
GROUP BY 1, 2
