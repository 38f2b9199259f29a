SELECT DISTINCT * EXCLUDE (received_at), 'unchanged' AS change_type
FROM events_raw
UNION ALL
SELECT * EXCLUDE (file_name, line_no), 'inserted'
FROM ${load_events_csv} ANTI JOIN events_raw USING (event_id)
