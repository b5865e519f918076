SELECT d.dt,
    count(DISTINCT mid) FILTER (a.day = d.day) AS dau,
    count(DISTINCT mid) FILTER (a.day > d.day - 7) AS wau,
    count(DISTINCT mid) AS mau,
    dau / mau AS stickiness
FROM (SELECT DISTINCT dt, day FROM device_days) d
JOIN device_days a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.dt
