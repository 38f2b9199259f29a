WITH versions AS (
    SELECT DISTINCT *, 'exported' AS change_type FROM orders_raw
    UNION ALL
    FROM ${upsert_orders}
),
months AS (
    SELECT
        strftime(created_at, '%Y-%m') AS order_month,
        coalesce(sum(revenue) FILTER (change_type = 'exported'), 0) AS exported,
        coalesce(sum(revenue) FILTER (change_type = 'inserted'), 0) AS added,
        coalesce(sum(revenue) FILTER (change_type <> 'exported'), 0) AS today
    FROM (SELECT *, net_amount::DECIMAL(18, 2) AS revenue FROM versions)
    WHERE status IN ('completed', 'returned', 'cancelled') AND revenue IS NOT NULL
    GROUP BY 1
)
SELECT
    order_month,
    exported::DOUBLE AS exported_revenue,
    added::DOUBLE AS added_revenue,
    (today - exported - added)::DOUBLE AS corrected_revenue,
    today::DOUBLE AS current_revenue
FROM months
