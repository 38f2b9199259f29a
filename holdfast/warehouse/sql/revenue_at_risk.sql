WITH exposed AS (
    SELECT *, total_revenue::DECIMAL(22, 2) * churn_score::DECIMAL(10, 2) * 0.01 AS exposure
    FROM ${churn_scores}
),
tiers (tier, lowest) AS (VALUES ('Silver', 5000), ('Gold', 20000), ('Platinum', 50000)),
actions (segment, action) AS (
    VALUES ('Active', 'Upsell'), ('At Risk', 'Retain'), ('High Risk', 'Retain_Urgent')
)
SELECT
    user_id, plan, country, segment, churn_score,
    total_revenue, recency_days, frequency, avg_order_value, total_events,
    round(exposure, 2)::DOUBLE AS revenue_at_risk,
    round(exposure * 0.25, 2)::DOUBLE AS potential_recovery_value,
    row_number() OVER (PARTITION BY segment ORDER BY exposure DESC NULLS LAST, user_id)
        AS priority_rank_in_segment,
    row_number() OVER (ORDER BY exposure DESC NULLS LAST, user_id) AS global_priority_rank,
    (SELECT coalesce(arg_max(tier, lowest), 'Bronze') FROM tiers WHERE lowest <= total_revenue)
        AS revenue_tier,
    coalesce(action, if(total_revenue >= 10000, 'Win_Back', 'Ignore')) AS recommended_action
FROM exposed LEFT JOIN actions USING (segment)
