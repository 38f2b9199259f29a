WITH history AS ${churn_score_history},
before AS (SELECT last_day(as_of_date + 1) AS as_of_date, user_id, segment FROM history)
SELECT
    as_of_date,
    coalesce(before.segment, 'Unscored') AS from_segment,
    coalesce(history.segment, 'Unscored') AS to_segment,
    count(*) AS user_count,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY as_of_date, from_segment) AS share_of_from
FROM history FULL JOIN before USING (as_of_date, user_id)
WHERE as_of_date IN (FROM ${month_ends} ORDER BY 1 OFFSET 1)
GROUP BY 1, 2, 3
