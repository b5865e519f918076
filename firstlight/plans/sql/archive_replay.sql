WITH fragments AS (
    SELECT ingest_dt, unnest(string_split(body, chr(10))) AS fragment FROM log_lines
), typed AS (
    SELECT *, CASE WHEN json_valid(fragment) THEN fragment::JSON END AS j FROM fragments
)
SELECT ingest_dt,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN (j ->> '$.start') <> '' THEN 'STARTUP'
         ELSE 'EVENT' END AS route,
    count(*) AS line_count, sum(strlen(fragment))::BIGINT AS byte_count
FROM typed
GROUP BY ALL
