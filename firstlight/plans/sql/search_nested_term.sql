SELECT doc_id, movie_name, list_position(actors, 'zeph oru tallo') AS cast_position
FROM titles
WHERE cast_position > 0
