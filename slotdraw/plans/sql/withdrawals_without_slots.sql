WITH $slots, $turns
SELECT account_id, withdraw_order, amount AS withdraw_amount,
       if(account_id IN (SELECT account_id FROM slots), 'all_closed', 'no_slots') AS reason
FROM turns
WHERE account_id NOT IN (SELECT account_id FROM slots WHERE open)
