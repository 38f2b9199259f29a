WITH exports AS (
    SELECT DISTINCT 'users' AS feed, coalesce(COLUMNS(*)::VARCHAR, '') FROM users_raw
    UNION ALL BY NAME
    SELECT DISTINCT 'orders' AS feed, coalesce(COLUMNS(*)::VARCHAR, '') FROM orders_raw
    UNION ALL BY NAME
    SELECT DISTINCT 'events' AS feed, coalesce(COLUMNS(*)::VARCHAR, '') FROM events_raw
),
usual AS (
    SELECT feed, name AS column_name, count(*) AS n, count(*) FILTER (value = '') AS blanks
    FROM exports UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (feed))))
    GROUP BY 1, 2
),
headers (feed, names) AS (
    SELECT 'users', list(column_name) FROM (DESCRIBE users_raw)
    UNION ALL SELECT 'orders', list(column_name) FROM (DESCRIBE orders_raw)
    UNION ALL SELECT 'events', list(column_name)[:8] FROM (DESCRIBE events_raw)
),
delivered AS (
    SELECT feed, file_name, column_name, count(*) AS accepted, accepted - count(field) AS empty
    FROM (
        SELECT feed, file_name, unnest(names[2:]) AS column_name, unnest(fields[2:]) AS field
        FROM ${judged_lines} JOIN headers USING (feed)
        WHERE verdict = 'accepted'
    )
    GROUP BY 1, 2, 3
)
SELECT
    feed,
    file_name,
    column_name,
    accepted,
    empty / accepted AS empty_share,
    blanks / n AS usual_share,
    (empty_share - usual_share) / nullif(sqrt(pooled * (1 - pooled) * (1 / accepted + 1 / n)), 0)
        AS z_score,
    coalesce(abs(z_score) >= 4 AND abs(empty_share - usual_share) * 100 >= 5, false) AS has_drifted
FROM (
    SELECT *, (empty + blanks) / (accepted + n) AS pooled
    FROM delivered LEFT JOIN usual USING (feed, column_name)
)
