WITH $slots, $requests,
on_arrival AS (
    WITH RECURSIVE turns AS (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY received_at, delivery_id) AS seq FROM requests
    ), $settlement
    SELECT * FROM outcomes
),
in_order AS (
    WITH RECURSIVE turns AS (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY withdraw_order) AS seq FROM requests
    ), $settlement
    SELECT * FROM outcomes
)
SELECT account_id, withdraw_order, a.amount AS withdraw_amount, a.received_at, a.paid AS paid_on_arrival,
       o.paid AS paid_in_order
FROM on_arrival a JOIN in_order o USING (account_id, withdraw_order)
WHERE a.paid <> o.paid
