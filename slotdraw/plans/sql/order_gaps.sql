WITH orders AS (
    SELECT 'balances' AS source, account_id, balance_order AS order_no FROM balances
    UNION
    SELECT 'withdrawals', account_id, withdraw_order FROM withdrawals
)
SELECT source, account_id, previous + 1 AS first_missing, order_no - 1 AS last_missing,
       order_no - previous - 1 AS missing_count
FROM (
    SELECT *, lag(order_no) OVER (PARTITION BY source, account_id ORDER BY order_no) AS previous
    FROM orders WHERE account_id IS NOT NULL AND order_no IS NOT NULL
)
WHERE order_no > previous + 1
