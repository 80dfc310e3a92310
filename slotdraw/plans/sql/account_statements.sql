WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, (seq - 1) // 100 + 1 AS page_no,
       arg_min(coalesce(capacity, 0) - drawn_before, seq) AS brought_forward,
       list({'withdraw_order': withdraw_order, 'withdraw_amount': amount, 'paid': paid} ORDER BY seq) AS entries,
       arg_max(funds_left, seq) AS carried_forward
FROM outcomes
GROUP BY ALL
