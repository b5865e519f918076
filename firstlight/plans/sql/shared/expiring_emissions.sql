-- The startups that pass sets which are emptied after more than 24 idle hours.
WITH paused AS (
    SELECT *, epoch_us(appended_at) - lag(epoch_us(appended_at))
        OVER (PARTITION BY dt ORDER BY arrival) AS pause
    FROM startups
), lives AS (
    SELECT *, count(*) FILTER (pause > 86400000000) OVER (PARTITION BY dt ORDER BY arrival) AS life
    FROM paused
)
SELECT * FROM lives QUALIFY arrival = min(arrival) OVER (PARTITION BY dt, life, mid)
