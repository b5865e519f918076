WITH members AS (
    SELECT *, list_prepend(j, actors) AS named FROM movie_writes
), accepted AS MATERIALIZED (
    SELECT * FROM members
    WHERE coalesce(json_type(j, '$.score'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(json_type(j, '$.actorList'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_bool_and([
            coalesce(json_type(x), 'NULL') IN ('NULL', 'OBJECT')
            AND coalesce(json_type(x, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
            AND ((x ->> '$.id') IS NULL OR (json_type(x, '$.id') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(x ->> '$.id' AS BIGINT) IS NOT NULL))
            FOR x IN named
        ])
    QUALIFY write_id = max(write_id) OVER (PARTITION BY doc_id)
)
SELECT doc_id, (j ->> '$.id')::BIGINT AS movie_id, j ->> '$.name' AS movie_name,
    (j ->> '$.score')::DOUBLE AS score,
    [
        CASE WHEN json_type(x) = 'OBJECT'
             THEN {'actor_id': (x ->> '$.id')::BIGINT, 'actor_name': x ->> '$.name'} END
        FOR x IN actors
    ] AS actor_list,
    CASE WHEN doc_id IN (SELECT doc_id FROM movies) THEN 'replaced' ELSE 'inserted' END AS action
FROM accepted
UNION ALL
SELECT doc_id, movie_id, movie_name, score, actor_list, 'kept'
FROM movies ANTI JOIN accepted USING (doc_id)
