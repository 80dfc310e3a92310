report AS (
    SELECT account_id, seq, step, NULL::BIGINT AS slot_seq, balance_order, value_before::DOUBLE AS initial_balance,
           value_after::DOUBLE AS available_balance, if(value_after > 0, 'AVAILABLE', 'BALANCE WITHDREW') AS status,
           if(remainder = 0,
              concat('Withdraw ', amount, ' successful, ', taken, ' withdrawn'),
              concat('Withdraw ', amount, ' partially successful, ', taken, ' withdrawn, ', remainder, ' remaining')
           ) AS message
    FROM draws
    UNION ALL
    SELECT account_id, seq, 0, NULL, NULL, NULL, NULL, NULL,
           concat('Withdraw ', amount, ' failed, insufficient balance')
    FROM outcomes WHERE NOT paid
    UNION ALL
    SELECT account_id, NULL, NULL, slot_seq, balance_order, balance::DOUBLE, balance::DOUBLE,
           if(balance > 0, 'AVAILABLE', 'BALANCE WITHDREW'), ''
    FROM closing WHERE final_value = balance
)
