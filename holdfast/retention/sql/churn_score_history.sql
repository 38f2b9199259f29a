WITH all_orders AS (FROM orders_raw), all_events AS (FROM events_raw)
SELECT * FROM ${month_ends}, LATERAL ${scores_as_of}
