WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, slot_seq, balance_order, balance AS initial_balance, final_value AS available_balance,
       CASE WHEN NOT walked THEN status WHEN final_value > 0 THEN 'AVAILABLE' ELSE 'BALANCE WITHDREW' END AS status
FROM closing
