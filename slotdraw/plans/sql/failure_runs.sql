WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY min(seq)) AS run_no,
       min(withdraw_order) AS first_withdraw_order, max(withdraw_order) AS last_withdraw_order,
       count(*) AS failures, sum(amount) AS failed_total, max(seq) < max(turns) AS recovered
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY account_id, paid ORDER BY seq) AS streak,
           count(*) OVER (PARTITION BY account_id) AS turns
    FROM outcomes
)
WHERE NOT paid
GROUP BY account_id, streak
