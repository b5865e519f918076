SELECT dt, ch, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS day_share,
    (rank() OVER (PARTITION BY dt ORDER BY count(*) DESC))::INT AS channel_rank
FROM device_days
GROUP BY dt, ch
