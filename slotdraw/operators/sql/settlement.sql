-- Settles `turns` against `slots`. A withdrawal is paid by the first slot from the head of the queue on
-- whose running total reaches what has been drawn so far plus the amount.
placed AS MATERIALIZED (
    SELECT *, row_number() OVER so_far AS slot_seq, count(*) FILTER (open) OVER so_far AS queue_no,
           sum(balance) FILTER (open) OVER so_far AS total
    FROM slots
    WINDOW so_far AS (
        PARTITION BY account_id ORDER BY balance_order, balance, status NULLS FIRST ROWS UNBOUNDED PRECEDING
    )
),
queue AS MATERIALIZED (SELECT * FROM placed WHERE open),
walk(account_id, seq, drawn_before, drawn, first_slot, last_slot, head) AS (
    SELECT DISTINCT account_id, 0::BIGINT, 0::DECIMAL(38, 2), 0::DECIMAL(38, 2), 1::BIGINT, NULL::BIGINT, 1::BIGINT
    FROM turns
    UNION ALL
    SELECT w.account_id, t.seq, w.drawn, w.drawn + if(count(q.queue_no) > 0, t.amount, 0), w.head, min(q.queue_no),
           coalesce(min(q.queue_no) + (arg_min(q.total, q.queue_no) = w.drawn + t.amount)::INT, w.head)
    FROM walk w
    JOIN turns t ON t.account_id = w.account_id AND t.seq = w.seq + 1
    LEFT JOIN queue q ON q.account_id = w.account_id AND q.queue_no >= w.head AND q.total >= w.drawn + t.amount
    GROUP BY w.account_id, t.seq, w.drawn, t.amount, w.head
),
outcomes AS MATERIALIZED (
    SELECT *, coalesce(last_slot - first_slot + 1, 0) AS slots_drawn,
           coalesce(queue_length, 0) - head + 1 AS open_slots, coalesce(capacity, 0) - drawn AS funds_left,
           last_slot IS NOT NULL OR (open_slots = 0 AND amount <= 0) AS paid
    FROM turns
    JOIN walk USING (account_id, seq)
    LEFT JOIN (
        SELECT account_id, count(*) AS queue_length, sum(balance) AS capacity FROM queue GROUP BY account_id
    ) USING (account_id)
),
draws AS (
    SELECT o.account_id, seq, withdraw_order, amount, queue_no, balance_order, queue_no - first_slot + 1 AS step,
           if(queue_no = first_slot, total - drawn_before, balance)::DECIMAL(18, 2) AS value_before,
           if(queue_no = last_slot, total - drawn, 0)::DECIMAL(18, 2) AS value_after,
           (value_before - value_after)::DECIMAL(18, 2) AS taken,
           if(queue_no = last_slot, 0, drawn - total)::DECIMAL(18, 2) AS remainder
    FROM (SELECT *, unnest(generate_series(first_slot, last_slot)) AS queue_no FROM outcomes) o
    JOIN queue USING (account_id, queue_no)
),
closing AS (
    SELECT p.*, d.value IS NOT NULL AS walked, coalesce(d.value, p.balance) AS final_value
    FROM placed p
    LEFT JOIN (SELECT account_id, queue_no, true AS open, arg_max(value_after, seq) AS value FROM draws GROUP BY ALL) d
        USING (account_id, queue_no, open)
)
