WITH $requests
SELECT account_id, withdraw_order, delivery_id, amount AS withdraw_amount, requested_at, received_at
FROM requests
