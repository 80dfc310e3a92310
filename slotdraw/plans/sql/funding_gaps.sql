WITH $slots, $turns,
funds AS (SELECT account_id, sum(balance) AS funds FROM slots WHERE open AND balance > 0 GROUP BY ALL),
running AS (
    SELECT account_id, withdraw_order, coalesce(funds, 0) AS capacity, row_number() OVER so_far AS position,
           sum(amount) OVER so_far AS requested, sum(amount) OVER (PARTITION BY account_id) AS requested_total, amount
    FROM turns LEFT JOIN funds USING (account_id)
    WHERE amount > 0
    WINDOW so_far AS (PARTITION BY account_id ORDER BY seq)
)
SELECT account_id, capacity, requested_total, requested_total - capacity AS gap,
       withdraw_order AS first_uncovered_order, position - 1 AS covered_count, requested - capacity AS first_shortfall
FROM running
WHERE requested > capacity AND requested - amount <= capacity
