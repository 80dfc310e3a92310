WITH $turns,
centred AS (
    SELECT *, quantile_disc(amount, 0.5) OVER account AS median_amount
    FROM turns
    WHERE amount > 0
    WINDOW account AS (PARTITION BY account_id)
    QUALIFY count(*) OVER account >= 10
)
SELECT account_id, withdraw_order, amount AS withdraw_amount, median_amount,
       quantile_disc(abs(amount - median_amount), 0.5) OVER (PARTITION BY account_id)::DECIMAL(18, 2)
           AS median_deviation
FROM centred
QUALIFY amount - median_amount > 10 * median_deviation
