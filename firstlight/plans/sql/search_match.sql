SELECT doc_id, movie_name, len(list_intersect(words, ['red', 'operation']))::INT AS matched_tokens
FROM titles
WHERE matched_tokens > 0
