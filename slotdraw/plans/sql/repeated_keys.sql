WITH $slots, $turns
SELECT source, account_id, order_no, count(*) AS copies, min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT (amount, status)) > 1 AS conflicting
FROM (
    SELECT 'balances', account_id, balance_order, balance, status FROM slots
    UNION ALL
    SELECT 'withdrawals', account_id, withdraw_order, amount, NULL FROM turns
) AS both_tables(source, account_id, order_no, amount, status)
GROUP BY ALL
HAVING copies > 1
