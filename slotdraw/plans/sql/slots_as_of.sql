WITH log AS (
    SELECT *, DATE '1970-01-01' + floor(epoch(changed_at) / 86400)::INTEGER AS day FROM balance_changes
), days AS (
    SELECT DISTINCT day AS as_of_date FROM log
), latest AS (
    SELECT * FROM days JOIN log ON day <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, account_id, balance_order ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT as_of_date, account_id, balance_order,
       if(change_id IS NULL, available_balance, new_available_balance) AS available_balance,
       if(change_id IS NULL, status, new_status) AS status, change_id AS last_change_id, changed_at
FROM (SELECT * FROM days, balances) LEFT JOIN latest USING (as_of_date, account_id, balance_order)
