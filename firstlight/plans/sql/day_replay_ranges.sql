SELECT dt, partition_id, min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset,
    count(*) AS devices
FROM startups
WHERE is_first
GROUP BY ALL
