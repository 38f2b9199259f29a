-- Every delivered line with its fields, which are null if its quoting is wrong.
WITH lines AS (
    SELECT 'users' AS feed, * FROM users_csv
    UNION ALL SELECT 'orders', * FROM orders_csv
    UNION ALL SELECT 'events', * FROM events_csv
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] END AS fields
    FROM lines
)
SELECT
    *,
    [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS integers,
    [
        if(
            regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(f AS DOUBLE)),
            try_cast(f AS DOUBLE),
            NULL
        )
        FOR f IN fields
    ] AS doubles,
    [
        if(length(f) = 19 AND try_cast(f AS TIMESTAMP)::VARCHAR = f, try_cast(f AS TIMESTAMP), NULL)
        FOR f IN fields
    ] AS moments
FROM split
