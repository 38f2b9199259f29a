SELECT
    segment,
    count(*) AS customer_count,
    sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    sum(revenue_at_risk::DECIMAL(18, 2))::DOUBLE AS total_revenue_at_risk,
    round(avg(churn_score::DECIMAL(18, 2))::DECIMAL(28, 9), 2)::DOUBLE AS avg_churn_score,
    sum(potential_recovery_value::DECIMAL(18, 2))::DOUBLE AS total_potential_recovery,
    round(avg(total_revenue::DECIMAL(18, 2))::DECIMAL(28, 9), 2)::DOUBLE AS avg_customer_revenue
FROM ${revenue_at_risk}
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1
