WITH visits AS (
    SELECT DISTINCT user_id, event_ts::DATE AS day
    FROM events_raw
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM visits)
JOIN visits ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY 1
