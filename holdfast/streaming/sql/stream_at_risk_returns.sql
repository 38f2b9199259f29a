SELECT
    user_id,
    recommended_action,
    potential_recovery_value,
    min(event_ts) AS first_seen,
    max(event_ts) AS last_seen,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_events
FROM ${load_events_csv} JOIN ${revenue_at_risk} USING (user_id)
WHERE recommended_action IN ('Retain_Urgent', 'Win_Back') AND event_ts::DATE > ${snapshot_date}
GROUP BY ALL
