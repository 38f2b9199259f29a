WITH declared (feed, layout) AS (
    VALUES
        ('users', 'text text text text text text bigint time time int double'),
        ('orders', 'text text text text double double bigint double time time text'),
        ('events', 'text text text text text text time double')
),
layouts AS (SELECT feed, string_split(layout, ' ') AS types FROM declared)
SELECT
    *,
    CASE
        WHEN len(fields) IS DISTINCT FROM len(types) THEN 'bad_shape'
        WHEN fields[1] IS NULL THEN 'missing_key'
        WHEN list_bool_or([
            fields[i] IS NOT NULL AND CASE types[i]
                WHEN 'bigint' THEN integers[i] IS NULL
                WHEN 'int' THEN try_cast(integers[i] AS INTEGER) IS NULL
                WHEN 'double' THEN doubles[i] IS NULL
                WHEN 'time' THEN moments[i] IS NULL
            END
            FOR i IN generate_series(1, len(types))
        ]) THEN 'bad_value'
        ELSE 'accepted'
    END AS verdict
FROM ${delivered_fields} JOIN layouts USING (feed)
WHERE line_no <> 1
