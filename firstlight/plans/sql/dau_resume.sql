WITH passed AS (
    SELECT s.*
    FROM startups s
    JOIN last_saves USING (topic, partition_id)
    JOIN partition_bounds USING (topic, partition_id)
    ANTI JOIN seen_devices USING (dt, mid)
    WHERE group_id = 'DAU_GROUP' AND until_offset BETWEEN first_offset AND record_offset
    QUALIFY arrival = min(arrival) OVER (PARTITION BY dt, mid)
), writes AS (
    SELECT index_date, mid, uid, ar, ch, vc, dt, hr, mi, ts, 0 AS arrival FROM dau_index
    UNION ALL
    SELECT arrival_dt, mid, uid, ar, ch, vc, dt, hr, mi, ts, arrival FROM passed
)
SELECT * EXCLUDE (arrival) FROM writes
QUALIFY arrival = max(arrival) OVER (PARTITION BY index_date, mid)
