WITH $last_changes
SELECT *, coalesce(available_balance = initial_balance, false) AS unaffected
FROM (
    SELECT account_id, balance_order, b.available_balance AS initial_balance,
           if(change_id IS NULL, b.available_balance, new_available_balance) AS available_balance,
           if(change_id IS NULL, status, new_status) AS status, change_id AS last_change_id
    FROM balances b LEFT JOIN last_changes USING (account_id, balance_order)
)
