WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause
    FROM (SELECT DISTINCT body, mid, ts, route FROM log_lines WHERE reason IS NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS visit
    FROM paused
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS line_count,
    count(*) FILTER (route = 'STARTUP') AS startups
FROM numbered
GROUP BY mid, visit
