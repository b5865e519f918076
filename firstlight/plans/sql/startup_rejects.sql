SELECT partition_id, record_offset, reason, record_value
FROM records
WHERE topic = 'STARTUP' AND reason IS NOT NULL
