WITH weighted AS (
    SELECT
        *,
        unnest(['baseline', 'equal', 'recency_heavy']) AS scenario,
        unnest([[0.40, 0.25, 0.20, 0.15], [0.25, 0.25, 0.25, 0.25], [0.70, 0.10, 0.10, 0.10]]) AS w,
        [recency_score, frequency_score, monetary_score, activity_score]::DECIMAL(12, 2)[] AS s
    FROM ${churn_scores}
),
rescored AS (
    SELECT
        scenario,
        segment AS current_segment,
        total_revenue::DECIMAL(20, 2) AS revenue,
        round(w[1] * s[1] + w[2] * s[2] + w[3] * s[3] + w[4] * s[4], 2) AS churn_score
    FROM weighted
)
SELECT
    scenario,
    current_segment,
    scenario_segment,
    count(*) AS user_count,
    sum(round(revenue * churn_score * 0.01, 2))::DOUBLE AS total_revenue_at_risk
FROM (SELECT *, ${segment_of_score} AS scenario_segment FROM rescored)
GROUP BY ALL
