WITH $slots
SELECT account_id, balance_order, balance AS available_balance, status,
       if(balance > 0, 'AVAILABLE', 'BALANCE WITHDREW') AS implied_status,
       CASE WHEN status = 'BALANCE WITHDREW' THEN 'closed_with_money'
            WHEN status = 'AVAILABLE' THEN 'available_but_empty'
            WHEN coalesce(status, '') = '' THEN 'missing'
            WHEN trim(translate(status, chr(160) || 'abcdefghijklmnopqrstuvwxyz', ' ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ')
                 IN ('AVAILABLE', 'BALANCE WITHDREW') THEN 'lookalike'
            ELSE 'unknown' END AS finding
FROM slots
WHERE status IS DISTINCT FROM implied_status
