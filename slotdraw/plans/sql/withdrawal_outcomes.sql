WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, seq, withdraw_order, amount AS withdraw_amount, paid, slots_drawn, drawn_before,
       drawn AS drawn_after
FROM outcomes
