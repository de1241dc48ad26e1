-- The five actors with the longest break between two years with a film.
WITH roles AS (
    SELECT DISTINCT film_id, release_year, actor.actor_id, actor.first_name, actor.last_name
    FROM films, unnest(actors) AS a(actor)
    WHERE actor.actor_id IS NOT NULL
),
gaps AS (
    SELECT *, release_year - lag(release_year) OVER (
               PARTITION BY actor_id, first_name, last_name ORDER BY release_year) AS gap
    FROM roles
)
SELECT actor_id, first_name, last_name, max(gap) AS max_gap_years
FROM gaps
WHERE gap > 0
GROUP BY ALL
ORDER BY max_gap_years DESC, actor_id, first_name NULLS LAST, last_name NULLS LAST
LIMIT 5
