SELECT dt, hr, count(*) AS devices,
    (sum(count(*)) OVER (PARTITION BY dt ORDER BY hr))::BIGINT AS devices_so_far
FROM startups
WHERE is_first
GROUP BY dt, hr
