SELECT
    from_score::INTEGER AS from_score,
    count(*) FILTER (churn_score >= from_score) AS flagged_users,
    count(*) FILTER (churn_score >= from_score AND lapsed) AS lapsed_users,
    lapsed_users / nullif(flagged_users, 0) AS "precision",
    lapsed_users / nullif(count(*) FILTER (lapsed), 0) AS recall,
    (flagged_users - lapsed_users) / nullif(count(*) FILTER (NOT lapsed), 0) AS false_alarm_rate,
    recall * count(*) / nullif(flagged_users, 0) AS lift
FROM (SELECT *, unnest(range(0, 100, 5)) AS from_score FROM ${backtest_outcomes})
WHERE churn_score IS NOT NULL
GROUP BY from_score
