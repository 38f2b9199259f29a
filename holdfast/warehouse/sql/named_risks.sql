SELECT risks.*, name, email
FROM ${revenue_at_risk} AS risks JOIN ${clean_users} AS people USING (user_id)
