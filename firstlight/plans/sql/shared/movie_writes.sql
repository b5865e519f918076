SELECT write_id, doc_id, j,
    CASE WHEN json_type(j, '$.actorList') = 'ARRAY'
         THEN json_extract(j, '$.actorList[*]') END AS actors
FROM (SELECT DISTINCT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM doc_writes)
WHERE index_name = 'movie_index' AND doc_id <> '' AND json_type(j) = 'OBJECT'
