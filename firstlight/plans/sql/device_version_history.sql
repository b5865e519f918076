WITH runs AS (
    SELECT mid, vc, min(dt) AS valid_from, count(*) AS active_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY dt)
            - row_number() OVER (PARTITION BY mid, vc ORDER BY dt) AS run
        FROM device_days
        WHERE vc IS NOT NULL
    )
    GROUP BY mid, vc, run
)
SELECT mid, valid_from, lead(valid_from) OVER device AS valid_to, vc,
    lag(vc) OVER device AS previous_vc, active_days
FROM runs
WINDOW device AS (PARTITION BY mid ORDER BY valid_from)
