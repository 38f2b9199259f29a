SELECT
    fields[1] AS event_id,
    fields[2] AS user_id,
    fields[3] AS event_type,
    fields[4] AS session_id,
    fields[5] AS platform,
    fields[6] AS page,
    moments[7] AS event_ts,
    doubles[8] AS duration_sec,
    file_name,
    line_no
FROM ${judged_lines}
WHERE feed = 'events' AND verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name, line_no) = 1
