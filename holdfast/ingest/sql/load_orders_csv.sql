SELECT
    fields[1] AS order_id,
    fields[2] AS user_id,
    fields[3] AS category,
    fields[4] AS status,
    doubles[5] AS amount,
    doubles[6] AS net_amount,
    integers[7] AS quantity,
    doubles[8] AS discount_pct,
    moments[9] AS created_at,
    moments[10] AS delivered_at,
    fields[11] AS payment_method,
    file_name,
    line_no
FROM ${judged_lines}
WHERE feed = 'orders' AND verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) = 1
