WITH lines AS (
    SELECT min(log_id) AS log_id, body::JSON AS j, mid, ts FROM log_lines WHERE reason IS NULL GROUP BY ALL
), items AS (
    SELECT *, 'page' AS fact, 0 AS item_number, j -> '$.page' AS item FROM lines
    UNION ALL
    SELECT *, 'error', 0, j -> '$.err' FROM lines
    UNION ALL
    SELECT *, 'action', generate_subscripts(j -> '$.actions[*]', 1), unnest(j -> '$.actions[*]') FROM lines
), facts AS (
    SELECT *, item ->> IF(fact = 'page', '$.stay_ms', '$.ts') AS spelt,
        CASE WHEN regexp_full_match(spelt, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
             THEN TRY_CAST(spelt AS DOUBLE) END AS number,
        CASE WHEN number >= 0 AND number < 1e13 THEN floor(number)::BIGINT END AS millis,
        IF(fact = 'action', coalesce(millis, ts), ts) AS clock
    FROM items WHERE json_type(item) = 'OBJECT'
)
SELECT log_id, fact, item_number, mid,
    strftime(epoch_ms(clock) + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt, clock AS ts,
    j ->> '$.page.name' AS page_name,
    IF(fact = 'page', millis, NULL) AS stay_ms,
    IF(fact = 'action', item ->> '$.kind', NULL) AS action_kind,
    IF(fact = 'action', item ->> '$.target', NULL) AS action_target,
    IF(fact = 'error', item ->> '$.code', NULL) AS error_code,
    IF(fact = 'error', item ->> '$.trace', NULL) AS error_trace
FROM facts
