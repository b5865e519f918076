WITH topic AS (
    SELECT DISTINCT partition_id, record_offset, appended_at FROM topic_records WHERE topic = 'STARTUP'
), ends AS (
    SELECT partition_id, min(record_offset) AS first_offset, max(record_offset) + 1 AS second_end,
        max(record_offset) FILTER (
            appended_at <= (SELECT max(appended_at) FROM topic) - INTERVAL 24 HOUR
        ) + 1 AS first_end
    FROM topic GROUP BY ALL
), stored AS (
    SELECT ends.*, until_offset FROM ends
    LEFT JOIN (FROM last_saves WHERE topic = 'STARTUP' AND group_id = 'DAU_GROUP') USING (partition_id)
), runs AS (
    SELECT 1 AS run_number, partition_id, first_offset, until_offset AS loaded, first_end AS saved_offset
    FROM stored WHERE first_end IS NOT NULL
    UNION ALL
    SELECT 2, partition_id, first_offset, coalesce(first_end, until_offset), second_end FROM stored
)
SELECT run_number, partition_id,
    CASE WHEN loaded IS NULL THEN 'latest'
         WHEN loaded BETWEEN first_offset AND saved_offset THEN 'saved'
         ELSE 'reset' END AS start_mode,
    IF(start_mode = 'saved', loaded, saved_offset) AS from_offset,
    (
        SELECT count(*) FROM topic t
        WHERE t.partition_id = runs.partition_id AND loaded >= first_offset
            AND record_offset >= loaded AND record_offset < saved_offset
    ) AS records,
    saved_offset
FROM runs
