WITH points AS (
    SELECT
        user_id,
        segment,
        churn_score,
        unnest(['recency', 'frequency', 'monetary', 'activity']) AS factor,
        unnest([1, 2, 3, 4]) AS place,
        unnest([recency_score, frequency_score, monetary_score, activity_score])::DECIMAL(18, 2)
            * unnest([0.40, 0.25, 0.20, 0.15]) AS earned
    FROM ${churn_scores}
    WHERE churn_score IS NOT NULL
),
compared AS (
    SELECT *, earned * count(*) OVER same - sum(earned) OVER same AS excess
    FROM points
    WINDOW same AS (PARTITION BY factor)
)
SELECT
    user_id,
    segment,
    churn_score,
    max(earned::DOUBLE) FILTER (place = 1) AS recency_points,
    max(earned::DOUBLE) FILTER (place = 2) AS frequency_points,
    max(earned::DOUBLE) FILTER (place = 3) AS monetary_points,
    max(earned::DOUBLE) FILTER (place = 4) AS activity_points,
    first(factor ORDER BY excess DESC, place) AS main_driver
FROM compared
GROUP BY ALL
