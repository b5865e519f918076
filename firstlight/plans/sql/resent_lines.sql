SELECT first(log_id ORDER BY received_at, log_id) AS first_log_id, count(*) AS copies,
    count(DISTINCT sender_id) AS senders,
    (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000 AS span_ms
FROM app_logs
WHERE body <> ''
GROUP BY body
HAVING count(*) > 1
