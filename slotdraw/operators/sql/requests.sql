requests AS (
    SELECT account_id, withdraw_order, delivery_id, requested_at, received_at,
           TRY_CAST(withdraw_amount::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM withdrawal_feed
    WHERE account_id IS NOT NULL AND withdraw_order IS NOT NULL
      AND isfinite(withdraw_amount) AND abs(withdraw_amount) <= 1e12
    QUALIFY row_number() OVER (PARTITION BY account_id, withdraw_order ORDER BY received_at, delivery_id) = 1
)
