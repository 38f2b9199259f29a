SELECT
    db_name,
    table_name,
    count(*) AS query_count,
    count(error_code) AS error_count,
    count(blocked_by) AS blocked_count,
    sum(latency_ms / len(list_distinct(table_names))) AS attributed_latency_ms
FROM (SELECT *, unnest(list_distinct(table_names)) AS table_name FROM ${logged_queries})
GROUP BY ALL
