WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, seq, step, withdraw_order, balance_order, value_before, taken, value_after, remainder
FROM draws
