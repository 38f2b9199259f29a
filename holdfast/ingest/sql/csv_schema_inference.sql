WITH lines AS (SELECT * FROM ${delivered_fields} WHERE fields IS NOT NULL),
headers AS (
    SELECT feed, arg_min(fields, file_name) AS names FROM lines WHERE line_no = 1 GROUP BY 1
),
places AS (SELECT *, unnest(generate_series(1, len(names))) AS i FROM headers)
SELECT
    places.feed || '_csv' AS dataset,
    i::INTEGER AS position,
    names[i] AS column_name,
    count(line_no) - count(fields[i]) AS null_count,
    count(fields[i]) AS value_count,
    count(integers[i]) AS integer_count,
    count(doubles[i]) AS double_count,
    count(moments[i]) AS timestamp_count,
    CASE
        WHEN value_count = 0 THEN 'string'
        WHEN integer_count >= 0.95 * value_count THEN 'bigint'
        WHEN double_count >= 0.95 * value_count THEN 'double'
        WHEN timestamp_count >= 0.95 * value_count THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM places
LEFT JOIN lines ON lines.feed = places.feed AND line_no <> 1 AND len(fields) = len(names)
GROUP BY 1, 2, 3
