SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT dt) AS active_days,
    first(vc ORDER BY ts DESC, vc DESC) FILTER (vc IS NOT NULL) AS last_vc
FROM (SELECT mid, vc, dt, ts FROM dau_index UNION ALL SELECT mid, vc, dt, ts FROM startups)
GROUP BY ALL
