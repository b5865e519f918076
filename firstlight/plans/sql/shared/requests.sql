SELECT *, [lower(word) FOR word IN regexp_extract_all(match_text, '[\p{L}\p{N}]+')] AS sought
FROM search_requests
