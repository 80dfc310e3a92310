last_changes AS (
    SELECT *
    FROM balance_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, balance_order ORDER BY changed_at DESC, change_id DESC) = 1
)
