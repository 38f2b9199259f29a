SELECT DISTINCT * FROM events_raw
