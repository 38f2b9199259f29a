WITH buyers AS (
    SELECT plan, list(DISTINCT order_date ORDER BY order_date) AS days
    FROM ${counted_orders} JOIN ${clean_users} USING (user_id)
    WHERE order_date <= ${snapshot_date}
    GROUP BY user_id, plan
),
waits AS (
    SELECT plan, coalesce(days[2], ${snapshot_date}) - days[1] AS wait, len(days) > 1 AS reordered
    FROM buyers
),
steps AS (SELECT plan, wait, count(*) AS reorders FROM waits WHERE reordered GROUP BY ALL),
exposed AS (
    SELECT
        plan,
        wait::INTEGER AS duration_days,
        (
            SELECT count(*) FROM waits
            WHERE waits.plan IS NOT DISTINCT FROM steps.plan AND waits.wait >= steps.wait
        ) AS at_risk,
        reorders
    FROM steps
)
SELECT
    *,
    product(1 - reorders / at_risk) OVER (PARTITION BY plan ORDER BY duration_days) AS survival
FROM exposed
