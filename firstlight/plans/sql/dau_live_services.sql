WITH arrivals AS (
    SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts, appended_at, partition_id, record_offset
    FROM startups
    UNION ALL
    SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts, received_at, -1, log_id
    FROM log_lines
    WHERE route = 'STARTUP' AND reason IS NULL
)
SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts FROM arrivals
QUALIFY row_number()
    OVER (PARTITION BY dt, mid ORDER BY appended_at, partition_id, record_offset) = 1
