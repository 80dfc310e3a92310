WITH winners AS (
    SELECT *
    FROM balance_feed
    WHERE account_id IS NOT NULL AND balance_order IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, balance_order ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT account_id, balance_order,
       if(delivery_id IS NULL, b.available_balance, w.available_balance) AS available_balance,
       if(delivery_id IS NULL, b.status, w.status) AS status,
       CASE WHEN delivery_id IS NULL THEN 'kept' WHEN b.account_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       delivery_id
FROM balances b FULL JOIN winners w USING (account_id, balance_order)
