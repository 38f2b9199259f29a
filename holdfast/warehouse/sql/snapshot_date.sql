SELECT max(created_at)::DATE FROM orders_raw WHERE status = 'completed'
