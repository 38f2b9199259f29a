SELECT
    country,
    recommended_action,
    (row_number() OVER (PARTITION BY country, recommended_action ORDER BY global_priority_rank))
        ::INTEGER AS list_position,
    user_id,
    name,
    email,
    global_priority_rank,
    potential_recovery_value
FROM ${named_risks}
WHERE recommended_action <> 'Ignore' AND email <> 'unknown@placeholder.com'
QUALIFY list_position <= 50
