WITH $requests
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS late_requests,
       sum(amount) AS amount_total, max(amount) AS max_amount
FROM requests
WHERE requested_at IS NOT NULL
GROUP BY ALL
