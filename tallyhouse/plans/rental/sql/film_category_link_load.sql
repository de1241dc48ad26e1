-- The links between films and categories that the catalogue requests add.
WITH film_category AS (
    SELECT DISTINCT film_id, lower(name) AS category
    FROM films, unnest(categories) AS c(name)
    WHERE name IS NOT NULL
)
SELECT film_id, lower(name) AS category
FROM app_requests JOIN films ON lower(title) = lower(film.title), unnest(film.categories) AS c(name)
WHERE kind = 'catalog' AND lower(name) IN (SELECT category FROM film_category)
EXCEPT
SELECT film_id, category FROM film_category
