-- Texts are cut into literals, comments, names, numbers with what clings to them, and the rest.
WITH tokens AS (
    SELECT
        *,
        regexp_extract_all(
            sql_text,
            '(?s)''(?:[^'']|'''')*''?|--[^\n]*|/\*.*?(?:\*/|$)|[A-Za-z_]\w*|\d+(?:\.\d+)?\w*|.'
        ) AS parts
    FROM ${logged_queries}
    WHERE sql_text IS NOT NULL
),
masked AS (
    SELECT
        *,
        array_to_string([
            CASE
                WHEN part[1] = '''' THEN '?'
                WHEN part[:2] IN ('--', '/*') THEN ' '
                WHEN regexp_matches(part, '^\w')
                    THEN lower(regexp_replace(part, '^\d+(\.\d+)?', '?'))
                ELSE part
            END
            FOR part IN parts
        ], '') AS text
    FROM tokens
)
SELECT
    regexp_replace(
        trim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g'), ' '), '\( *\?( *, *\?)* *\)', '(?)', 'g'
    ) AS shape,
    count(*) AS query_count,
    count(DISTINCT fingerprint) AS fingerprint_count,
    sum(latency)::DOUBLE AS total_latency_ms
FROM masked
GROUP BY 1
