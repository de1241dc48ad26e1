-- The five actors whose latest film lies furthest back from 2026.
WITH roles AS (
    SELECT DISTINCT film_id, release_year, actor.actor_id, actor.first_name, actor.last_name
    FROM films, unnest(actors) AS a(actor)
    WHERE actor.actor_id IS NOT NULL
)
SELECT actor_id, first_name, last_name, max(release_year) AS latest_release_year,
       2026 - max(release_year) AS years_inactive
FROM roles
WHERE release_year IS NOT NULL
GROUP BY ALL
ORDER BY years_inactive DESC, actor_id, first_name NULLS LAST, last_name NULLS LAST
LIMIT 5
