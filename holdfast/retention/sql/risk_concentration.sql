SELECT
    user_id,
    global_priority_rank,
    revenue_at_risk,
    sum(revenue_at_risk) OVER so_far AS cumulative_at_risk,
    sum(revenue_at_risk) OVER so_far / sum(revenue_at_risk) OVER () AS cumulative_share,
    count(*) OVER so_far / count(*) OVER () AS customer_share
FROM ${revenue_at_risk}
WHERE revenue_at_risk > 0
WINDOW so_far AS (ORDER BY global_priority_rank)
