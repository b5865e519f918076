SELECT to_timestamp(epoch_us(r.appended_at) // 5000000 * 5) AS batch_start, partition_id,
    min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset,
    count(*) AS records_in, count(r.reason) AS rejected, count(*) FILTER (is_first) AS kept
FROM records r LEFT JOIN startups USING (topic, partition_id, record_offset)
WHERE topic = 'STARTUP'
GROUP BY ALL
