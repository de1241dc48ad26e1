-- Drama, travel and documentary films per release year.
SELECT release_year,
       count(DISTINCT film_id) FILTER (upper(name) = 'DRAMA') AS number_of_drama_movies,
       count(DISTINCT film_id) FILTER (upper(name) = 'TRAVEL') AS number_of_travel_movies,
       count(DISTINCT film_id) FILTER (upper(name) = 'DOCUMENTARY') AS number_of_documentary_movies
FROM films, unnest(categories) AS c(name)
WHERE name IS NOT NULL
GROUP BY release_year
ORDER BY release_year DESC NULLS FIRST
