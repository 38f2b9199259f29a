WITH records (user_id, plan, country, is_active, from_file, from_line) AS (
    SELECT
        fields[1], fields[5], coalesce(fields[4], 'Unknown'), integers[10]::INT, file_name, line_no
    FROM ${judged_lines}
    WHERE feed = 'users' AND verdict = 'accepted'
    UNION ALL
    SELECT user_id, plan, country, is_active, NULL, NULL FROM ${clean_users}
),
openings AS (
    FROM records
    WINDOW in_order AS (PARTITION BY user_id ORDER BY from_file NULLS FIRST, from_line)
    QUALIFY row_number() OVER in_order = 1
        OR plan IS DISTINCT FROM lag(plan) OVER in_order
        OR country IS DISTINCT FROM lag(country) OVER in_order
        OR is_active IS DISTINCT FROM lag(is_active) OVER in_order
)
SELECT
    user_id, row_number() OVER in_order AS version, plan, country, is_active, from_file, from_line,
    lead(from_file) OVER in_order AS to_file,
    lead(from_line) OVER in_order AS to_line,
    to_file IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY user_id ORDER BY from_file NULLS FIRST, from_line)
