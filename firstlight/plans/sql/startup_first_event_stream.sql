WITH events AS (
    SELECT mid, ts, min(log_id) AS log_id FROM log_lines
    WHERE route = 'EVENT' AND reason IS NULL
    GROUP BY ALL
)
SELECT s.log_id, s.mid, s.ts,
    CASE WHEN e.ts - s.ts <= 60000 THEN e.log_id END AS event_log_id,
    CASE WHEN e.ts - s.ts <= 60000 THEN e.ts - s.ts END AS wait_ms
FROM (SELECT * FROM log_lines WHERE route = 'STARTUP' AND reason IS NULL) s
ASOF LEFT JOIN events e ON s.mid = e.mid AND s.ts <= e.ts
