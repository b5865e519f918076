SELECT partition_id, count(*) AS records, count(r.reason) AS rejected,
    count(*) FILTER (NOT is_first) AS suppressed, count(*) FILTER (is_first) AS kept,
    max(record_offset) + 1 AS saved_offset
FROM records r LEFT JOIN startups USING (topic, partition_id, record_offset)
WHERE topic = 'STARTUP'
GROUP BY ALL
