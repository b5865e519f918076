WITH clockless AS MATERIALIZED (
    SELECT * FROM records WHERE topic = 'STARTUP' AND reason = 'no_ts'
), mended AS (
    SELECT partition_id, record_offset, mid, record_value ->> '$.ts' AS given,
        CASE WHEN regexp_full_match(given, '0{0,2}\d,\d{3},\d{3},\d{3},\d{3}') THEN 'grouped_digits'
             WHEN regexp_full_match(given, '\d{16}') THEN 'microseconds'
             ELSE 'arrival_time' END AS repair,
        CASE repair WHEN 'grouped_digits' THEN replace(given, ',', '')::BIGINT
                    WHEN 'microseconds' THEN given::BIGINT // 1000
                    ELSE epoch_us(appended_at) // 1000 END AS clock,
        strftime(epoch_ms(clock) + INTERVAL 8 HOUR, '%Y-%m-%d') AS day
    FROM clockless
)
SELECT partition_id, record_offset, day AS dt, mid, clock AS ts, repair,
    NOT EXISTS (SELECT 1 FROM startups s WHERE s.dt = m.day AND s.mid = m.mid) AS adds_device
FROM mended m
