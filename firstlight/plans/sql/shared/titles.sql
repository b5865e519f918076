SELECT *,
    [lower(word) FOR word IN regexp_extract_all(movie_name, '[\p{L}\p{N}]+')] AS words,
    [actor.actor_name FOR actor IN actor_list] AS actors
FROM movies
