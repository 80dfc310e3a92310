WITH RECURSIVE $slots, $turns, $settlement
SELECT coalesce(status, 'None') AS input_status, count(*) AS slots, count(*) FILTER (walked) AS slots_walked,
       sum(balance) AS opening_total, sum(balance - final_value) AS drawn_total
FROM closing
GROUP BY ALL
