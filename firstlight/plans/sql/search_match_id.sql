SELECT doc_id, movie_id, movie_name, score
FROM titles
WHERE list_contains(words, 'red') AND movie_id = 1 AND list_contains(actors, 'zeph oru tallo')
