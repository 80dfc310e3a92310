WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, seq, withdraw_order, amount AS withdraw_amount, funds_left, amount - funds_left AS shortfall,
       CASE WHEN account_id NOT IN (SELECT account_id FROM slots) THEN 'no_slots'
            WHEN open_slots = 0 THEN 'all_closed'
            ELSE 'insufficient' END AS reason
FROM outcomes
WHERE NOT paid
