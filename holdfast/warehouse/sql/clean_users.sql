SELECT DISTINCT * REPLACE (
    coalesce(nullif(email, ''), 'unknown@placeholder.com') AS email,
    coalesce(nullif(country, ''), 'Unknown') AS country
)
FROM users_raw
