WITH marked AS (
    SELECT
        *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
            AS opens
    FROM ${stream_event_dedup}
    WHERE session_id IS NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT
    user_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS event_count,
    coalesce(sum(duration_sec), 0) AS total_time_sec
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS run
    FROM marked
)
GROUP BY user_id, run
