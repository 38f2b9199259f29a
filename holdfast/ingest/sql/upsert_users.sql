WITH old AS ${clean_users},
new AS (SELECT * EXCLUDE (file_name, line_no) FROM ${load_users_csv})
SELECT *, 'inserted' AS change_type FROM new ANTI JOIN old USING (user_id)
UNION ALL
SELECT *, 'updated' FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (user_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM new INTERSECT FROM old)
UNION ALL
SELECT *, 'unchanged' FROM old ANTI JOIN new USING (user_id)
