SELECT topic, partition_id, count(*) AS records, sum(copies - 1)::BIGINT AS repeated_rows,
    min(record_offset) AS first_offset, max(record_offset) + 1 AS end_offset,
    end_offset - first_offset - count(*) AS missing_offsets,
    sum(coalesce(strlen(record_value), 0))::BIGINT AS value_bytes,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM (SELECT *, count(*) AS copies FROM topic_records GROUP BY ALL)
GROUP BY topic, partition_id
