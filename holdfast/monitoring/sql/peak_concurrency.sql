WITH running AS (
    SELECT
        db_name,
        started_at,
        started_at + to_microseconds((latency * 1000)::BIGINT) AS ended_at,
        unnest(range(hour_start, ended_at, INTERVAL 1 HOUR)) AS hour
    FROM ${logged_queries}
    WHERE started_at IS NOT NULL AND latency > 0
),
pieces AS (
    SELECT
        db_name,
        hour,
        greatest(started_at, hour) AS opens,
        least(ended_at, hour + INTERVAL 1 HOUR) AS closes
    FROM running
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY db_name, hour ORDER BY instant) AS level
    FROM (SELECT *, unnest([opens, closes]) AS instant, unnest([1, -1]) AS step FROM pieces)
)
SELECT
    db_name,
    hour AS hour_start,
    count(*) AS running_queries,
    max(level)::BIGINT AS peak_running,
    first(instant ORDER BY level DESC, instant) AS peak_at,
    sum(epoch_us(closes) - epoch_us(opens)) / 1000 AS busy_ms
FROM levels
WHERE step = 1
GROUP BY 1, 2
