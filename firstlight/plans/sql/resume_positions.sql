WITH starts AS (
    SELECT topic, group_id, partition_id, until_offset AS saved_offset,
        CASE WHEN until_offset IS NULL THEN 'latest'
             WHEN until_offset BETWEEN first_offset AND end_offset THEN 'saved'
             ELSE 'reset' END AS start_mode,
        CASE WHEN start_mode = 'saved' THEN until_offset ELSE end_offset END AS start_offset
    FROM (SELECT DISTINCT topic, group_id FROM offset_ledger)
    JOIN partition_bounds USING (topic)
    LEFT JOIN last_saves USING (topic, group_id, partition_id)
)
SELECT starts.*,
    count(DISTINCT record_offset) FILTER (record_offset >= start_offset) AS pending,
    count(DISTINCT record_offset) FILTER (start_mode <> 'saved') AS skipped
FROM starts JOIN topic_records USING (topic, partition_id)
GROUP BY ALL
