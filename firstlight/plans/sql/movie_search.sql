SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, doc_id) AS hit_rank,
    doc_id, movie_id, movie_name, score, actor_list
FROM titles
WHERE list_contains(words, 'red') AND list_contains(actors, 'zeph oru tallo')
QUALIFY hit_rank <= 20
