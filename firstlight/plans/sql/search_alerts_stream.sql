WITH offered AS (
    SELECT write_id, doc_id,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS movie_id,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR'
             THEN [lower(w) FOR w IN regexp_extract_all(j ->> '$.name', '[\p{L}\p{N}]+')]
    END AS words,
        [(x ->> '$.name') FOR x IN actors IF json_type(x, '$.name') = 'VARCHAR'] AS names
    FROM movie_writes
)
SELECT request_id, doc_id, min(write_id) AS write_id
FROM requests JOIN offered
    ON (match_text IS NULL OR list_has_any(sought, words))
    AND (match_id IS NULL OR match_id = movie_id)
    AND (actor_name IS NULL OR list_contains(names, actor_name))
GROUP BY ALL
