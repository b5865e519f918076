WITH days AS (
    SELECT dt, day, count(*) AS dau, count(DISTINCT nullif(uid, '')) AS accounts,
        count(*) FILTER (coalesce(uid, '') = '') AS signed_out
    FROM device_days
    GROUP BY ALL
)
SELECT d.dt, d.dau, d.accounts, d.signed_out, d.dau - coalesce(y.dau, 0) AS dau_change
FROM days d LEFT JOIN days y ON y.day = d.day - 1
