WITH hours AS (
    SELECT DISTINCT topic, to_timestamp(epoch_us(appended_at) // 3600000000 * 3600) AS hour_start
    FROM topic_records
), ends AS (
    SELECT topic, hour_start, partition_id, max(record_offset) + 1 AS end_so_far
    FROM hours JOIN topic_records USING (topic)
    WHERE appended_at < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
), positions AS (
    SELECT topic, hour_start, group_id, partition_id, arg_max(until_offset, batch_id) AS saved
    FROM hours JOIN offset_ledger USING (topic)
    WHERE saved_at < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
), lags AS (
    SELECT topic, group_id, hour_start,
        greatest(end_so_far - coalesce(saved, first_offset), 0) AS behind
    FROM ends
    JOIN partition_bounds USING (topic, partition_id)
    JOIN (SELECT DISTINCT topic, group_id FROM offset_ledger) USING (topic)
    LEFT JOIN positions USING (topic, hour_start, group_id, partition_id)
)
SELECT topic, group_id, hour_start, sum(behind)::BIGINT AS total_lag, max(behind) AS max_lag,
    count(*) FILTER (behind > 0) AS lagging_partitions
FROM lags
GROUP BY ALL
