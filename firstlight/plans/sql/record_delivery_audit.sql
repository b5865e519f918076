WITH batches AS (
    SELECT DISTINCT * FROM offset_ledger
), due AS (
    SELECT DISTINCT topic, group_id, partition_id, record_offset, appended_at
    FROM topic_records JOIN (SELECT DISTINCT topic, group_id FROM batches) USING (topic)
), tallies AS (
    SELECT d.*, count(b.batch_id) AS times, min(b.saved_at) AS confirmed_at
    FROM due d LEFT JOIN batches b
        ON b.topic = d.topic AND b.group_id = d.group_id AND b.partition_id = d.partition_id
        AND b.from_offset <= d.record_offset AND d.record_offset < b.until_offset
    GROUP BY ALL
), reach AS (
    SELECT topic, group_id, partition_id, max(until_offset) AS furthest FROM batches GROUP BY ALL
)
SELECT topic, group_id, partition_id,
    count(*) FILTER (times = 1) AS read_once,
    count(*) FILTER (times > 1) AS read_again,
    count(*) FILTER (times = 0 AND record_offset < furthest) AS skipped,
    count(*) FILTER (times = 0 AND (furthest IS NULL OR record_offset >= furthest)) AS pending,
    count(*) FILTER (confirmed_at > appended_at + INTERVAL 5 SECOND) AS slow
FROM tallies LEFT JOIN reach USING (topic, group_id, partition_id)
GROUP BY ALL
