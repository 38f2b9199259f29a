SELECT
    hour_start,
    query_count,
    avg(query_count) OVER day_before AS baseline_mean,
    stddev_samp(query_count) OVER day_before AS baseline_stddev,
    (query_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    coalesce(round(abs(z_score), 12) >= 3, query_count <> baseline_mean) AS is_anomaly
FROM ${query_volume_hourly}
WINDOW day_before AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER day_before = 24
