WITH RECURSIVE links AS (
    SELECT * FROM (SELECT DISTINCT mid, uid FROM dau_index WHERE uid <> '')
    QUALIFY count(*) OVER (PARTITION BY uid) <= 5
), neighbours AS (
    SELECT DISTINCT a.mid, b.mid AS other FROM links a JOIN links b USING (uid)
), reached(mid, origin) AS (
    SELECT DISTINCT mid, mid FROM dau_index
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (mid) WHERE origin < other
), sightings AS (
    SELECT dt, mid, person, min(dt) OVER (PARTITION BY person) AS first_dt
    FROM dau_index JOIN (SELECT mid, min(origin) AS person FROM reached GROUP BY mid) USING (mid)
)
SELECT dt, count(DISTINCT mid) AS devices, count(DISTINCT person) AS persons,
    count(DISTINCT person) FILTER (dt = first_dt) AS new_persons
FROM sightings
GROUP BY dt
