WITH RECURSIVE links AS (
    SELECT DISTINCT mid, uid FROM dau_index WHERE uid <> ''
), neighbours AS (
    SELECT DISTINCT a.mid, b.mid AS other FROM links a JOIN links b USING (uid)
), reached(mid, origin) AS (
    SELECT DISTINCT mid, mid FROM dau_index
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (mid) WHERE origin < other
), members AS (
    SELECT mid, min(origin) AS group_mid FROM reached GROUP BY mid
), sizes AS (
    SELECT group_mid, count(DISTINCT mid) AS group_devices, count(DISTINCT uid) AS group_accounts
    FROM members LEFT JOIN links USING (mid)
    GROUP BY group_mid
)
SELECT mid, group_mid, group_devices, group_accounts FROM members JOIN sizes USING (group_mid)
