WITH RECURSIVE $slots, $turns, $settlement
SELECT row_number() OVER (ORDER BY failed_count DESC, failed_total DESC, account_id)::INT AS place, *
FROM (
    SELECT account_id, count(*) FILTER (NOT paid) AS failed_count, sum(amount) FILTER (NOT paid) AS failed_total,
           failed_count / count(*) AS failure_rate
    FROM outcomes GROUP BY account_id HAVING failed_count > 0
)
QUALIFY place <= 100
