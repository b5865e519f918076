WITH span AS (
    SELECT min(index_date)::DATE AS first_day, max(index_date)::DATE AS last_day FROM dau_index
), calendar AS (
    SELECT ch, first_day, unnest(range(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM span, (SELECT DISTINCT ch FROM device_days WHERE ch IS NOT NULL)
), counts AS (
    SELECT ch, first_day, day, count(mid) AS devices
    FROM calendar LEFT JOIN device_days USING (ch, day)
    GROUP BY ALL
)
SELECT ch, strftime(day, '%Y-%m-%d') AS dt, devices,
    (median(devices) OVER week_before)::BIGINT AS baseline,
    CASE WHEN devices > 2 * baseline THEN 'spike'
         WHEN devices < baseline / 2 THEN 'drop'
         ELSE 'normal' END AS status
FROM counts
WINDOW week_before AS (PARTITION BY ch ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY day >= first_day + 7
