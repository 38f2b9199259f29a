SELECT
    fields[1] AS user_id,
    coalesce(fields[2], 'unknown@placeholder.com') AS email,
    fields[3] AS name,
    coalesce(fields[4], 'Unknown') AS country,
    fields[5] AS plan,
    fields[6] AS channel,
    integers[7] AS age,
    moments[8] AS created_at,
    moments[9] AS last_login_at,
    integers[10]::INTEGER AS is_active,
    doubles[11] AS lifetime_value,
    file_name,
    line_no
FROM ${judged_lines}
WHERE feed = 'users' AND verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) = 1
