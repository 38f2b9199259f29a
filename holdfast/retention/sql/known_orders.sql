SELECT * FROM ${counted_orders} SEMI JOIN users_raw USING (user_id)
