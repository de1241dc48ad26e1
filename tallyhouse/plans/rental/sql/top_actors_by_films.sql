-- The five actors with the most films since 2015.
WITH roles AS (
    SELECT DISTINCT film_id, release_year, actor.actor_id, actor.first_name, actor.last_name
    FROM films, unnest(actors) AS a(actor)
    WHERE actor.actor_id IS NOT NULL
)
SELECT actor_id, first_name, last_name, count(*) AS number_of_movies
FROM roles
WHERE release_year >= 2015
GROUP BY ALL
ORDER BY number_of_movies DESC, first_name NULLS LAST, last_name NULLS LAST, actor_id
LIMIT 5
