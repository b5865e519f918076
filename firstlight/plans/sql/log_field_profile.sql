WITH objects AS MATERIALIZED (
    SELECT ingest_dt, body FROM log_lines WHERE route IN ('STARTUP', 'EVENT')
), scopes AS (
    SELECT ingest_dt, 'top' AS scope, body::JSON AS j FROM objects
    UNION ALL
    SELECT ingest_dt, 'common', body -> '$.common' FROM objects
    WHERE json_type(body, '$.common') = 'OBJECT'
), members AS (
    SELECT ingest_dt, scope, unnest(json_keys(j)) AS field_name, unnest(json_type(j, '$.*')) AS kind
    FROM scopes
)
SELECT scope, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS line_count, min(ingest_dt) AS first_dt, max(ingest_dt) AS last_dt
FROM members
GROUP BY ALL
