WITH $requests,
judged AS (
    SELECT patience_minutes, amount, epoch_us(received_at) - epoch_us(requested_at) > patience_minutes * 6e7 AS late
    FROM (SELECT *, unnest([0, 1, 5, 15, 60, 360, 1440, 5760]) AS patience_minutes FROM requests)
    WHERE requested_at IS NOT NULL
)
SELECT patience_minutes, count(*) AS requests, count(*) FILTER (late) AS late_requests,
       coalesce(sum(amount) FILTER (late), 0) AS late_total, count(*) FILTER (late) / count(*) AS late_share
FROM judged
GROUP BY patience_minutes
