WITH RECURSIVE $slots, $turns, $settlement
SELECT coalesce(outcome, 'all') AS outcome, coalesce(depth, 'all') AS depth, count(*) AS withdrawal_count,
       count(DISTINCT account_id) AS accounts, sum(amount) AS amount_total
FROM (
    SELECT *, if(paid, 'paid', 'failed') AS outcome, if(slots_drawn >= 3, '3+', slots_drawn::VARCHAR) AS depth
    FROM outcomes
)
GROUP BY ROLLUP (outcome, depth)
HAVING count(*) > 0
