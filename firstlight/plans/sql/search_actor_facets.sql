SELECT actor_name, count(*) AS hits, avg(score) AS avg_score,
    first(doc_id ORDER BY score DESC NULLS LAST, doc_id) AS best_doc_id
FROM (
    SELECT DISTINCT doc_id, score, unnest(actors) AS actor_name
    FROM titles
    WHERE list_contains(words, 'red')
)
WHERE actor_name IS NOT NULL
GROUP BY ALL
