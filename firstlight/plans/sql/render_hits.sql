WITH hits AS (
    SELECT *, [
        CASE WHEN a IS NULL THEN 'null'
             ELSE '{id=' || coalesce(a.actor_id::VARCHAR, 'null')
                || ', name=' || coalesce(a.actor_name, 'null') || '}' END
        FOR a IN actor_list
    ] AS shown
    FROM titles
    WHERE list_contains(actors, 'zeph oru tallo')
)
SELECT doc_id,
    'actorList -> [' || array_to_string(shown, ', ') || ']'
    || ',id -> ' || coalesce(movie_id::VARCHAR, 'null')
    || ',name -> ' || coalesce(movie_name, 'null')
    || ',score -> ' || coalesce(score::VARCHAR::DECIMAL(38, 1)::VARCHAR, 'null') AS rendered
FROM hits
