WITH $checked_rows
SELECT source, account_id, order_no, amount, reason
FROM checked_rows
WHERE reason IS NOT NULL
