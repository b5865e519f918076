SELECT ingest_dt, sender_id, count(*) AS line_count,
    sum(coalesce(strlen(body), 0))::BIGINT AS byte_count,
    count(*) FILTER (reason IN ('bad_json', 'not_object')) AS unroutable,
    count(*) FILTER (reason IN ('no_common', 'no_mid', 'no_ts')) AS incomplete,
    count(DISTINCT mid) FILTER (reason IS NULL) AS devices
FROM log_lines
GROUP BY ALL
