WITH RECURSIVE $slots, $requests,
turns AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY withdraw_order) AS seq FROM requests),
$settlement
SELECT account_id, count(*) FILTER (paid) AS paid_count, count(*) FILTER (NOT paid) AS failed_count,
       arg_max(open_slots, seq) AS open_slots, arg_max(funds_left, seq) AS funds_left
FROM outcomes
GROUP BY ALL
