WITH versions AS (
    SELECT dt, vc, count(*) AS devices,
        [TRY_CAST(n AS HUGEINT) FOR n IN regexp_extract_all(vc, '[0-9]+')[1:3]] AS numbers
    FROM device_days
    WHERE regexp_matches(vc, '^v[0-9]+\.[0-9]+\.[0-9]+')
    GROUP BY dt, vc
)
SELECT v.dt, v.vc, v.devices, v.devices / sum(o.devices) AS day_share,
    sum(o.devices) FILTER (o.numbers >= v.numbers) / sum(o.devices) AS share_at_least
FROM versions v JOIN versions o USING (dt)
GROUP BY v.dt, v.vc, v.devices
