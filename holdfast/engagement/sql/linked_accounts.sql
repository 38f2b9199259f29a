WITH RECURSIVE addresses AS (
    SELECT
        user_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM users_raw
),
tokens AS (
    SELECT user_id, 'email' AS kind, address AS token
    FROM addresses
    WHERE address LIKE '%@%' AND address <> 'unknown@placeholder.com'
    UNION
    SELECT user_id, 'session', session_id
    FROM events_raw SEMI JOIN users_raw USING (user_id)
    WHERE session_id <> ''
),
links AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour
    FROM tokens AS one JOIN tokens AS other USING (kind, token)
),
reach (user_id, reached) AS (
    SELECT user_id, user_id FROM users_raw
    UNION
    SELECT reach.user_id, neighbour FROM reach JOIN links ON links.user_id = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
