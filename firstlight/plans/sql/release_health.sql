WITH lines AS MATERIALIZED (
    SELECT * FROM log_lines WHERE reason IS NULL
)
SELECT ingest_dt, vc, count(DISTINCT mid) AS devices,
    count(*) FILTER (route = 'STARTUP') AS startups,
    count(*) FILTER (TRY_CAST(body ->> '$.start.loading_ms' AS DOUBLE) >= 3000) AS slow_startups,
    count(body ->> '$.err') AS errors,
    (devices - count(DISTINCT mid) FILTER ((body ->> '$.err') IS NOT NULL)) / devices
        AS error_free_share
FROM lines
GROUP BY ingest_dt, vc
