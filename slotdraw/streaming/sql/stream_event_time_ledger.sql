WITH RECURSIVE $slots, $requests,
turns AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY requested_at, withdraw_order) AS seq
    FROM requests
    WHERE received_at <= requested_at + INTERVAL 1 HOUR
),
$settlement
SELECT account_id, withdraw_order, step, balance_order, taken, value_after
FROM draws
