SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, doc_id) AS hit_rank,
    doc_id, score, count(*) OVER (PARTITION BY request_id) AS total_hits
FROM requests JOIN titles
    ON (match_text IS NULL OR list_has_any(sought, words))
    AND (match_id IS NULL OR match_id = movie_id)
    AND (actor_name IS NULL OR list_contains(actors, actor_name))
WHERE coalesce(page_from, 0) >= 0
QUALIFY hit_rank - coalesce(page_from, 0) BETWEEN 1 AND coalesce(page_size, 20)
