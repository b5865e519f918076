-- What each distinct line says. Days and hours are cut in UTC+8.
WITH texts AS (
    SELECT body AS line FROM app_logs UNION SELECT record_value FROM topic_records
), typed AS (
    SELECT line, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM texts
), members AS (
    SELECT line, j,
        CASE WHEN j IS NULL THEN 'bad_json'
             WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
             WHEN (j ->> '$.start') <> '' THEN 'STARTUP'
             ELSE 'EVENT' END AS route,
        j ->> '$.common.mid' AS mid, j ->> '$.common.uid' AS uid, j ->> '$.common.ar' AS ar,
        j ->> '$.common.ch' AS ch, j ->> '$.common.vc' AS vc,
        CASE WHEN regexp_full_match(j ->> '$.ts', '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
             THEN TRY_CAST(j ->> '$.ts' AS DOUBLE) END AS clock
    FROM typed
), timed AS (
    SELECT *, CASE WHEN clock >= 0 AND clock < 1e13 THEN floor(clock)::BIGINT END AS ts FROM members
)
SELECT line, route, mid, uid, ar, ch, vc, ts, '00' AS mi,
    strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt,
    strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%H') AS hr,
    CASE WHEN route IN ('bad_json', 'not_object') THEN route
         WHEN json_type(j, '$.common') IS DISTINCT FROM 'OBJECT' THEN 'no_common'
         WHEN coalesce(mid, '') = '' THEN 'no_mid'
         WHEN ts IS NULL THEN 'no_ts' END AS reason
FROM timed
