SELECT
    feed,
    file_name,
    count(verdict) AS data_lines,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'missing_key') AS missing_key,
    count(*) FILTER (verdict = 'bad_value') AS bad_value,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(DISTINCT fields[1]) FILTER (verdict = 'accepted') AS distinct_keys
FROM (SELECT DISTINCT feed, file_name FROM ${delivered_fields})
LEFT JOIN ${judged_lines} USING (feed, file_name)
GROUP BY ALL
