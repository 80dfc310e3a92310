WITH $slots
SELECT account_id, row_number() OVER so_far AS queue_no, balance_order, balance AS available_balance,
       sum(balance) OVER so_far - balance AS total_before, sum(balance) OVER so_far AS total_after
FROM slots
WHERE open
WINDOW so_far AS (PARTITION BY account_id ORDER BY balance_order, balance ROWS UNBOUNDED PRECEDING)
