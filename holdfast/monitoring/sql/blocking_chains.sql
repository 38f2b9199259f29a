WITH RECURSIVE queries AS ${logged_queries},
walk (query_id, reached, passed) AS (
    SELECT query_id, blocked_by, [query_id] FROM queries WHERE blocked_by IS NOT NULL
    UNION ALL
    SELECT walk.query_id, blocked_by, list_append(passed, reached)
    FROM walk JOIN queries ON queries.query_id = reached
    WHERE blocked_by IS NOT NULL AND NOT list_contains(passed, reached)
),
ends AS (
    SELECT
        walk.query_id,
        if(head.query_id IS NULL, 'missing', 'resolved') AS outcome,
        reached AS root_query_id,
        len(passed) AS depth,
        fingerprint AS root_fingerprint,
        count(*) OVER (PARTITION BY reached) AS root_victims
    FROM walk LEFT JOIN queries AS head ON head.query_id = reached
    WHERE head.blocked_by IS NULL
)
SELECT * REPLACE (coalesce(outcome, 'cycle') AS outcome)
FROM (SELECT query_id FROM queries WHERE blocked_by IS NOT NULL) LEFT JOIN ends USING (query_id)
