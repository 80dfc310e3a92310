WITH as_stored AS (WITH RECURSIVE $slots, $turns, $settlement SELECT * FROM outcomes),
$last_changes,
changed AS (
    SELECT account_id, balance_order, if(change_id IS NULL, status, new_status) AS status,
           if(change_id IS NULL, available_balance, new_available_balance) AS available_balance
    FROM balances LEFT JOIN last_changes USING (account_id, balance_order)
),
corrected AS (WITH RECURSIVE balances AS (SELECT * FROM changed), $slots, $turns, $settlement SELECT * FROM outcomes)
SELECT account_id, seq, s.withdraw_order, s.amount AS withdraw_amount, s.paid AS paid_before, c.paid AS paid_after
FROM as_stored s JOIN corrected c USING (account_id, seq)
WHERE s.paid <> c.paid
