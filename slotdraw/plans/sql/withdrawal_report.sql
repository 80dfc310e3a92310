WITH RECURSIVE $slots, $turns, $settlement, $report
SELECT account_id, balance_order, initial_balance, available_balance, status,
       regexp_replace(message, '(\.\d)0', '\1', 'g') AS validation_result
FROM report
