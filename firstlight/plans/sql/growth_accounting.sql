WITH steps AS (
    SELECT dt, day, lag(day) OVER device AS day_before, lead(day) OVER device AS day_after
    FROM device_days
    WINDOW device AS (PARTITION BY mid ORDER BY day)
), lapses AS (
    SELECT day + 1 AS day, count(*) AS gone FROM steps
    WHERE day_after IS DISTINCT FROM day + 1
    GROUP BY ALL
)
SELECT dt, count(*) AS dau, count(*) FILTER (day_before IS NULL) AS new_devices,
    count(*) FILTER (day_before = day - 1) AS retained,
    count(*) FILTER (day_before < day - 1) AS returned, coalesce(max(gone), 0) AS lapsed
FROM steps LEFT JOIN lapses USING (day)
GROUP BY dt
