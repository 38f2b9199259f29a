WITH completed AS (FROM ${load_orders_csv} WHERE status = 'completed'),
first_contacts AS (
    FROM campaign_contacts
    WHERE contacted_at IS NOT NULL AND is_holdout IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY contacted_at, contact_id) = 1
),
customers AS (
    SELECT
        (
            FROM (VALUES ('Upsell'), ('Retain'), ('Retain_Urgent'), ('Win_Back')) AS known (name)
            WHERE lower(name) = lower(trim(first_contacts.action, ' '))
        ) AS action,
        is_holdout,
        revenue_at_risk,
        (
            SELECT sum(coalesce(net_amount, 0)) FROM completed
            WHERE completed.user_id = first_contacts.user_id
                AND created_at > contacted_at AND created_at <= contacted_at + INTERVAL 30 DAY
        ) AS bought
    FROM first_contacts JOIN ${revenue_at_risk} USING (user_id)
    WHERE contacted_at + INTERVAL 30 DAY <= (SELECT max(created_at) FROM completed)
),
arms AS (
    SELECT
        action,
        count(*) FILTER (NOT is_holdout) AS contacted_users,
        avg(ordered) FILTER (NOT is_holdout) AS contacted_order_rate,
        avg(spent) FILTER (NOT is_holdout) AS contacted_revenue_per_user,
        count(*) FILTER (is_holdout) AS holdout_users,
        avg(ordered) FILTER (is_holdout) AS holdout_order_rate,
        avg(spent) FILTER (is_holdout) AS holdout_revenue_per_user,
        1 / nullif(contacted_users, 0) + 1 / nullif(holdout_users, 0) AS weight,
        nullif(sqrt(var_pop(ordered) * weight), 0) AS rate_error,
        sqrt(var_samp(spent) * weight) AS revenue_error,
        nullif(avg(revenue_at_risk) FILTER (NOT is_holdout), 0) AS at_risk
    FROM (
        SELECT *, (bought IS NOT NULL)::INT AS ordered, coalesce(bought, 0) AS spent FROM customers
    )
    GROUP BY action
)
SELECT
    * EXCLUDE (weight, rate_error, revenue_error, at_risk),
    (contacted_order_rate - holdout_order_rate) / rate_error AS z_score,
    (contacted_revenue_per_user - holdout_revenue_per_user) / at_risk AS recovery_rate,
    1.96 * revenue_error / abs(at_risk) AS recovery_margin
FROM arms
