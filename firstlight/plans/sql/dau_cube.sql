SELECT strftime(date_trunc('week', day), '%Y-%m-%d') AS week_start,
    grouping(ar, ch, vc)::INT AS rolled_up, ar, ch, vc,
    count(*) AS device_days, count(DISTINCT mid) AS devices
FROM device_days
GROUP BY week_start, CUBE (ar, ch, vc)
