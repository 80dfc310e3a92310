WITH RECURSIVE $slots, $requests,
turns AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS run_date,
           row_number() OVER (PARTITION BY account_id ORDER BY run_date, withdraw_order) AS seq
    FROM requests
),
$settlement
SELECT run_date, account_id, count(*) FILTER (paid) AS paid_count, count(*) FILTER (NOT paid) AS failed_count,
       sum(drawn - drawn_before) AS drawn_total, arg_max(funds_left, seq) AS funds_left
FROM outcomes
GROUP BY ALL
