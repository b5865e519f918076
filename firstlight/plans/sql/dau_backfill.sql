WITH candidates AS (
    SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts, index_date, 0 AS arrival FROM dau_index
    UNION ALL
    SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts, NULL, arrival FROM startups
)
SELECT * EXCLUDE (index_date, arrival),
    CASE WHEN arrival = 0 THEN 'kept'
         WHEN min(arrival) OVER (PARTITION BY dt, mid) = 0 THEN 'replaced'
         ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, arrival, index_date) = 1
