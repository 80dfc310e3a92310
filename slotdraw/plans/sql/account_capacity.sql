WITH $slots
SELECT account_id, count(*) AS slots, count(*) FILTER (open) AS open_slots, sum(if(open, balance, 0)) AS capacity,
       sum(if(open, 0, balance)) AS closed_total, min(balance_order) FILTER (open) AS first_open_order
FROM slots
GROUP BY ALL
