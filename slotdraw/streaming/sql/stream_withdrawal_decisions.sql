WITH RECURSIVE $slots, $requests,
turns AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY received_at, delivery_id) AS seq FROM requests
),
$settlement
SELECT account_id, withdraw_order, delivery_id, amount AS withdraw_amount, paid, slots_drawn, funds_left
FROM outcomes
