turns AS (
    SELECT account_id, withdraw_order, TRY_CAST(withdraw_amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
           row_number() OVER (PARTITION BY account_id ORDER BY withdraw_order, withdraw_amount) AS seq
    FROM withdrawals
    WHERE account_id IS NOT NULL AND withdraw_order IS NOT NULL
      AND isfinite(withdraw_amount) AND abs(withdraw_amount) <= 1e12
)
