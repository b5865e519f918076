SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts, log_id,
    count(*) OVER (PARTITION BY dt, mid) AS startups
FROM log_lines
WHERE route = 'STARTUP' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, log_id) = 1
