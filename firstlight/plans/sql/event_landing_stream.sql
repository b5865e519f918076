SELECT partition_id, record_offset, dt, hr, mid, ts, record_value
FROM records
WHERE topic = 'EVENT' AND reason IS NULL
QUALIFY arrival = min(arrival) OVER (PARTITION BY record_value)
