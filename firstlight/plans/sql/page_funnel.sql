WITH RECURSIVE lines AS MATERIALIZED (
    SELECT * FROM log_lines WHERE reason IS NULL
), views AS (
    SELECT dt, mid, ts, body ->> '$.page.name' AS page,
        list_position(['home', 'detail', 'cart', 'checkout', 'paid'], page) AS step
    FROM lines
), reached(dt, mid, step, page, ts) AS (
    SELECT dt, mid, step, page, min(ts) FROM views WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT v.dt, v.mid, v.step, v.page, min(v.ts)
    FROM reached r JOIN views v
        ON v.dt = r.dt AND v.mid = r.mid AND v.step = r.step + 1 AND v.ts >= r.ts
    GROUP BY ALL
)
SELECT dt, step, page, count(*) AS devices, count(*) / max(count(*)) OVER (PARTITION BY dt) AS share
FROM reached
GROUP BY dt, step, page
