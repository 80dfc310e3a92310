checked_rows AS (
    SELECT *, CASE
        WHEN account_id IS NULL OR order_no IS NULL THEN 'null_key'
        WHEN amount IS NULL THEN 'null_amount'
        WHEN NOT isfinite(amount) THEN 'not_finite'
        WHEN abs(amount) > 1e12 THEN 'too_large'
        WHEN TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2))::VARCHAR::DOUBLE <> amount THEN 'sub_cent'
        WHEN source = 'withdrawals' AND amount <= 0 THEN 'not_positive'
        WHEN open AND amount < 0 THEN 'negative_slot'
        WHEN count(*) OVER (PARTITION BY source, account_id, order_no) > 1 THEN 'repeated_key'
    END AS reason
    FROM (
        SELECT 'balances', account_id, balance_order, available_balance, status IS DISTINCT FROM 'BALANCE WITHDREW'
        FROM balances
        UNION ALL
        SELECT 'withdrawals', account_id, withdraw_order, withdraw_amount, NULL FROM withdrawals
    ) AS both_tables(source, account_id, order_no, amount, open)
)
