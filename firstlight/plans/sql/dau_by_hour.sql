WITH hours AS (
    SELECT dt, day, lpad(unnest(range(24))::VARCHAR, 2, '0') AS hr
    FROM (SELECT DISTINCT dt, day FROM device_days)
), curve AS (
    SELECT dt, day, hr, count(mid) AS devices,
        (sum(count(mid)) OVER (PARTITION BY dt ORDER BY hr))::BIGINT AS devices_so_far
    FROM hours LEFT JOIN device_days USING (dt, day, hr)
    GROUP BY dt, day, hr
)
SELECT c.dt, c.hr, c.devices, c.devices_so_far, y.devices_so_far AS yesterday_so_far
FROM curve c LEFT JOIN curve y ON y.day = c.day - 1 AND y.hr = c.hr
