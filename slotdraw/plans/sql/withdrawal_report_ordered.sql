WITH RECURSIVE $slots, $turns, $settlement, $report
SELECT row_number() OVER (ORDER BY seq IS NULL, account_id, seq, step, slot_seq) AS row_no,
       account_id, balance_order, initial_balance, available_balance, status,
       regexp_replace(message, '(\.\d)0', '\1', 'g') AS validation_result
FROM report
