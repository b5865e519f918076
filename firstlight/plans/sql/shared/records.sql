-- Each record once; "arrival" numbers them in the order in which they count as having come.
SELECT *,
    strftime(make_timestamp(epoch_us(appended_at)) + INTERVAL 8 HOUR, '%Y-%m-%d') AS arrival_dt,
    row_number() OVER (ORDER BY appended_at, partition_id, record_offset) AS arrival
FROM (SELECT DISTINCT * FROM topic_records)
JOIN line_facts ON record_value IS NOT DISTINCT FROM line
