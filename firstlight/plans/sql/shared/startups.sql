SELECT *, arrival = min(arrival) OVER (PARTITION BY dt, mid) AS is_first
FROM records
WHERE topic = 'STARTUP' AND reason IS NULL
