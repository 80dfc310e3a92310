WITH $last_changes
SELECT account_id, balance_order, new_available_balance AS available_balance, new_status AS status,
       change_id AS last_change_id, changed_at
FROM last_changes SEMI JOIN balances USING (account_id, balance_order)
