WITH startup_topic AS (
    SELECT DISTINCT * FROM topic_records WHERE topic = 'STARTUP'
), passed AS (
    SELECT partition_id, max(record_offset) AS last_offset
    FROM startup_topic
    WHERE appended_at <= (SELECT max(appended_at) - INTERVAL 24 HOUR FROM startup_topic)
    GROUP BY ALL
)
SELECT partition_id, record_offset, appended_at, record_key, record_value
FROM startup_topic LEFT JOIN passed USING (partition_id)
WHERE last_offset IS NULL OR record_offset > last_offset
