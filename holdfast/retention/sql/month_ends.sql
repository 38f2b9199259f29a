SELECT last_day(${snapshot_date} - to_months(back::INTEGER)) AS as_of_date
FROM generate_series(1, 12) AS months (back)
