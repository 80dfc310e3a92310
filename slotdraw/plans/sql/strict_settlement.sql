WITH RECURSIVE $checked_rows,
slots AS (
    SELECT account_id, order_no AS balance_order, NULL AS status, open,
           TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS balance
    FROM checked_rows
    WHERE source = 'balances' AND reason IS NULL
),
turns AS (
    SELECT account_id, order_no AS withdraw_order, TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
           row_number() OVER (PARTITION BY account_id ORDER BY order_no) AS seq
    FROM checked_rows
    WHERE source = 'withdrawals' AND reason IS NULL
),
$settlement
SELECT account_id, withdraw_order, amount AS withdraw_amount, paid, funds_left,
       (SELECT min(balance_order) FROM queue q WHERE o.paid AND q.account_id = o.account_id AND q.total >= o.drawn)
           AS last_balance_order
FROM outcomes o
