WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, seq, withdraw_order, amount AS withdraw_amount, count(queue_no) AS open_slots,
       coalesce(max(total), 0) >= amount AS payable,
       min(queue_no) FILTER (total >= amount) AS slots_needed,
       min(balance_order) FILTER (total >= amount) AS last_balance_order,
       (amount - arg_min(total - balance, queue_no) FILTER (total >= amount))::DECIMAL(18, 2) AS last_taken
FROM turns LEFT JOIN queue USING (account_id)
GROUP BY account_id, seq, withdraw_order, amount
