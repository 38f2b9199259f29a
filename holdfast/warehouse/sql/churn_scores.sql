-- Features in ten-thousandths make every percentile a whole number, so no step is inexact.
WITH buyers AS (SELECT * FROM ${user_features} WHERE recency_days < 9999),
measures AS (
    SELECT
        user_id,
        unnest(['recency', 'frequency', 'monetary', 'activity']) AS factor,
        unnest([40, 25, 20, 15]) AS weight,
        (unnest([recency_days, frequency, total_revenue, total_events])::DECIMAL(28, 2) * 10000)
            ::HUGEINT AS amount
    FROM buyers
),
bounded AS (
    SELECT
        *,
        nullif(round(quantile_cont(amount, 0.95) OVER (PARTITION BY factor)), 0)::HUGEINT AS bound
    FROM measures
),
shares AS (
    SELECT
        *,
        least(amount * sign(bound), abs(bound)) AS part,
        if(factor = 'recency', part, abs(bound) - part) AS risky,
        sign(risky) * ((abs(risky) * 20000 + abs(bound)) // (2 * abs(bound))) AS score
    FROM bounded
),
scored AS (
    SELECT
        user_id,
        max(score) FILTER (factor = 'recency') / 100 AS recency_score,
        max(score) FILTER (factor = 'frequency') / 100 AS frequency_score,
        max(score) FILTER (factor = 'monetary') / 100 AS monetary_score,
        max(score) FILTER (factor = 'activity') / 100 AS activity_score,
        if(count(score) = 4, round(sum(score * weight)::BIGINT * 0.0001, 2), NULL)::DOUBLE
            AS churn_score
    FROM shares
    GROUP BY user_id
)
SELECT
    user_id, plan, country, total_revenue, recency_days, frequency, avg_order_value, total_events,
    scored.* EXCLUDE (user_id),
    ${segment_of_score} AS segment
FROM buyers JOIN scored USING (user_id)
