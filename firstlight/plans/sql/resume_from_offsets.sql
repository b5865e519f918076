SELECT DISTINCT partition_id, record_offset, record_value
FROM topic_records
JOIN last_saves USING (topic, partition_id)
JOIN partition_bounds USING (topic, partition_id)
WHERE topic = 'STARTUP' AND group_id = 'REPORT_GROUP'
    AND until_offset BETWEEN first_offset AND record_offset
