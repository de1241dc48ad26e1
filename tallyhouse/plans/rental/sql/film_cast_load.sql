-- The links between films and actors that the catalogue requests add.
WITH roles AS (
    SELECT DISTINCT film_id, release_year, actor.actor_id, actor.first_name, actor.last_name
    FROM films, unnest(actors) AS a(actor)
    WHERE actor.actor_id IS NOT NULL
),
wishes AS (
    SELECT DISTINCT film_id, lower(actor.first_name) AS first_name,
           lower(actor.last_name) AS last_name
    FROM app_requests JOIN films ON lower(title) = lower(film.title),
         unnest(film.actors) AS a(actor)
    WHERE kind = 'catalog' AND actor.first_name IS NOT NULL AND actor.last_name IS NOT NULL
),
resolved AS (
    SELECT *, (SELECT min(actor_id) FROM roles r
               WHERE lower(r.first_name) = w.first_name AND lower(r.last_name) = w.last_name)
               AS existing_actor_id
    FROM wishes w
)
SELECT *
FROM resolved w ANTI JOIN roles r ON r.film_id = w.film_id AND r.actor_id = existing_actor_id
