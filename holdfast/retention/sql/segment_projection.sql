WITH RECURSIVE segments AS (
    SELECT unnest(['Active', 'At Risk', 'High Risk', 'Churned']) AS segment
),
pooled AS (
    SELECT
        from_segment,
        to_segment,
        sum(user_count) / sum(sum(user_count)) OVER (PARTITION BY from_segment) AS chance
    FROM ${segment_migration}
    WHERE 'Unscored' NOT IN (from_segment, to_segment)
    GROUP BY 1, 2
),
chances AS MATERIALIZED (
    FROM pooled
    UNION ALL
    SELECT segment, segment, if(segment IN (SELECT from_segment FROM pooled), 0, 1) FROM segments
),
today AS MATERIALIZED (
    SELECT 0 AS months_ahead, segment, count(user_id)::DOUBLE AS expected_users
    FROM segments LEFT JOIN ${churn_scores} USING (segment)
    GROUP BY ALL
),
projection AS (
    FROM today
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_users * chance)
    FROM projection JOIN chances ON from_segment = segment
    WHERE months_ahead < 12
    GROUP BY ALL
)
FROM projection
