SELECT partition_id, record_offset, dt, mid,
    CASE WHEN EXISTS (SELECT 1 FROM seen_devices d WHERE d.dt = s.dt AND d.mid = s.mid) THEN 'seen'
         WHEN is_first THEN 'new'
         ELSE 'repeat' END AS status
FROM startups s
