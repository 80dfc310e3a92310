WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, queue_no, balance_order, count(*) AS draws, sum(taken) AS taken_total,
       min(withdraw_order) AS first_withdraw_order, max(withdraw_order) AS last_withdraw_order,
       arg_max(value_after, seq) = 0 AS emptied
FROM draws
GROUP BY ALL
