WITH lenient AS (WITH RECURSIVE $slots, $turns, $settlement SELECT * FROM outcomes),
available AS (SELECT * FROM balances WHERE status = 'AVAILABLE'),
stricter AS (WITH RECURSIVE balances AS (SELECT * FROM available), $slots, $turns, $settlement SELECT * FROM outcomes)
SELECT account_id, seq, l.withdraw_order, l.amount AS withdraw_amount, l.paid AS paid_before, s.paid AS paid_after
FROM lenient l JOIN stricter s USING (account_id, seq)
WHERE l.paid <> s.paid
