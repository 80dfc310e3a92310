WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, balance_order, balance AS available_balance, status AS input_status,
       CASE WHEN NOT open THEN 'closed' WHEN walked THEN 'walked' ELSE 'not_reached' END AS reason
FROM closing
WHERE final_value = balance
