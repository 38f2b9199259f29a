WITH shares AS (
    SELECT
        as_of_date,
        band,
        count(*) AS scored_users,
        (count(*) FILTER (least(greatest(floor(churn_score / 10), 0), 9) = band) + 0.5)
            / (scored_users + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS band FROM ${churn_score_history})
    WHERE churn_score IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    now.as_of_date,
    now.scored_users,
    sum((now.share - before.share) * ln(now.share / before.share)) AS stability_index,
    stability_index >= 0.1 AS has_drifted
FROM shares AS now
JOIN shares AS before ON before.band = now.band AND last_day(before.as_of_date + 1) = now.as_of_date
GROUP BY 1, 2
