SELECT doc_id, score, row_number() OVER (ORDER BY score DESC NULLS LAST, doc_id) AS hit_rank,
    (hit_rank - 1) // 20 * 20 AS page_from
FROM titles
WHERE list_contains(words, 'red')
