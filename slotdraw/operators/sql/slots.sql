slots AS (
    SELECT account_id, balance_order, status, status IS DISTINCT FROM 'BALANCE WITHDREW' AS open,
           TRY_CAST(available_balance::VARCHAR AS DECIMAL(18, 2)) AS balance
    FROM balances
    WHERE account_id IS NOT NULL AND balance_order IS NOT NULL
      AND isfinite(available_balance) AND abs(available_balance) <= 1e12
)
