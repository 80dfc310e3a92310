WITH deliveries AS (
    SELECT *, TRY_CAST(stored::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM (
        SELECT 'withdrawal_feed', account_id, withdraw_order, withdraw_amount, received_at, delivery_id
        FROM withdrawal_feed
        UNION ALL
        SELECT 'balance_feed', account_id, balance_order, available_balance, received_at, delivery_id FROM balance_feed
    ) AS both_feeds(source, account_id, order_no, stored, received_at, delivery_id)
    WHERE account_id IS NOT NULL AND order_no IS NOT NULL AND isfinite(stored) AND abs(stored) <= 1e12
)
SELECT source, account_id, order_no, count(*) AS deliveries,
       first(amount ORDER BY received_at, delivery_id) AS first_amount,
       last(amount ORDER BY received_at, delivery_id) AS last_amount,
       (max(amount) - min(amount))::DECIMAL(18, 2) AS spread
FROM deliveries
GROUP BY ALL
HAVING count(DISTINCT amount) > 1
