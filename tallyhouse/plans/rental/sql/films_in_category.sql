-- Animation films of 2017 to 2019 with a rate above 1.
SELECT DISTINCT film_id, title
FROM films, unnest(categories) AS c(name)
WHERE upper(name) = 'ANIMATION' AND release_year BETWEEN 2017 AND 2019 AND rental_rate > 1
ORDER BY title, film_id
