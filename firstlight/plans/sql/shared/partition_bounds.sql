SELECT topic, partition_id, min(record_offset) AS first_offset, max(record_offset) + 1 AS end_offset
FROM topic_records
GROUP BY ALL
