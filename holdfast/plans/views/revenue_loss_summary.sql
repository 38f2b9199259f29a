SELECT
    segment,
    count(*) AS customer_count,
    sum(round(risks.total_revenue * 100)) / 100 AS total_revenue,
    sum(round(risks.revenue_at_risk * 100)) / 100 AS total_revenue_at_risk,
    round(avg(round(churn_score * 100))) / 100 AS avg_churn_score,
    sum(round(potential_recovery_value * 100)) / 100 AS total_potential_recovery,
    round(avg(round(risks.total_revenue * 100))) / 100 AS avg_customer_revenue
FROM revenue_at_risk AS risks
GROUP BY segment
ORDER BY total_revenue_at_risk DESC NULLS LAST, segment
