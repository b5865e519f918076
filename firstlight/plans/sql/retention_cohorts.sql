WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY dt, ch) AS cohort_size
    FROM (SELECT * FROM device_days QUALIFY dt = min(dt) OVER (PARTITION BY mid))
)
SELECT m.dt AS cohort_dt, m.ch, (d.day - m.day)::INT AS day_offset, count(*) AS devices,
    cohort_size, count(*) / cohort_size AS retention
FROM members m JOIN device_days d USING (mid)
GROUP BY m.dt, m.ch, day_offset, cohort_size
