SELECT 'dau:' || dt AS set_key, mid,
    NOT EXISTS (SELECT 1 FROM seen_devices d WHERE d.dt = m.dt AND d.mid = m.mid) AS added,
    (SELECT max(appended_at) + INTERVAL 24 HOUR FROM startups s WHERE s.dt = m.dt) AS expires_at
FROM (SELECT dt, mid FROM seen_devices UNION SELECT dt, mid FROM startups) m
