WITH runs AS (
    SELECT mid, count(*) AS days, min(dt) AS first_dt, max(dt) AS final_dt
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY mid ORDER BY day))::INT AS run
        FROM device_days
    )
    GROUP BY mid, run
)
SELECT mid, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_days,
    first(first_dt ORDER BY days DESC, first_dt) AS longest_from, max(final_dt) AS last_dt
FROM runs
GROUP BY mid
