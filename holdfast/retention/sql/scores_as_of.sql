-- For use inside a statement that has an as_of_date, all_orders and all_events.
WITH orders_raw AS (FROM all_orders WHERE created_at::DATE <= as_of_date),
events_raw AS (FROM all_events WHERE event_ts::DATE <= as_of_date)
SELECT user_id, recency_days, frequency, total_revenue, total_events, churn_score, segment
FROM ${churn_scores}
