SELECT change_id, account_id, balance_order, row_number() OVER in_time AS version,
       new_available_balance AS available_balance, new_status AS status, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to
FROM (SELECT DISTINCT * FROM balance_changes) SEMI JOIN balances USING (account_id, balance_order)
WINDOW in_time AS (PARTITION BY account_id, balance_order ORDER BY changed_at, change_id)
