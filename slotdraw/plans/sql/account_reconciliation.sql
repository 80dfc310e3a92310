WITH RECURSIVE $slots, $turns, $settlement
SELECT account_id, coalesce(slot_count, 0) AS slots,
       coalesce(paid_count, 0) AS paid_count, coalesce(failed_count, 0) AS failed_count,
       coalesce(opening_total, 0) AS opening_total, coalesce(drawn_total, 0) AS drawn_total,
       coalesce(closing_total, 0) AS closing_total,
       coalesce(paid_total, 0) AS paid_total, coalesce(failed_total, 0) AS failed_total
FROM (
    SELECT account_id, count(*) AS slot_count, sum(balance) AS opening_total, sum(final_value) AS closing_total
    FROM closing GROUP BY ALL
) FULL JOIN (
    SELECT account_id, count(*) FILTER (paid) AS paid_count, count(*) FILTER (NOT paid) AS failed_count,
           arg_max(drawn, seq) AS drawn_total, sum(amount) FILTER (paid) AS paid_total,
           sum(amount) FILTER (NOT paid) AS failed_total
    FROM outcomes GROUP BY ALL
) USING (account_id)
