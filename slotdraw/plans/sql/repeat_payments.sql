WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, withdraw_order, count(*) AS copies, count(*) FILTER (paid) AS times_paid,
       sum(amount) FILTER (paid) AS paid_total, paid_total - min(amount) FILTER (paid) AS excess
FROM outcomes
GROUP BY account_id, withdraw_order
HAVING times_paid > 1
