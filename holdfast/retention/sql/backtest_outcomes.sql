WITH cutoff AS (SELECT ${snapshot_date} - 180 AS as_of_date),
earlier_orders AS (FROM orders_raw WHERE created_at::DATE <= (FROM cutoff)),
earlier_events AS (FROM events_raw WHERE event_ts::DATE <= (FROM cutoff)),
later AS (
    SELECT user_id, sum(revenue) AS revenue
    FROM ${counted_orders}
    WHERE order_date - (FROM cutoff) BETWEEN 1 AND 180
    GROUP BY 1
),
scored AS MATERIALIZED (
    WITH orders_raw AS (FROM earlier_orders), events_raw AS (FROM earlier_events)
    SELECT user_id, recency_days, frequency, total_revenue, total_events, churn_score, segment
    FROM ${churn_scores}
)
SELECT
    (FROM cutoff) AS as_of_date,
    scored.*,
    later.user_id IS NULL AS lapsed,
    coalesce(revenue, 0)::DOUBLE AS later_revenue
FROM scored LEFT JOIN later USING (user_id)
