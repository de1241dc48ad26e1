-- The most rented film in each of four countries.
WITH counts AS (
    SELECT country, film_id, title, rating, trim(language_name, ' ') AS language_name, length_min,
           release_year, count(*) AS rental_count
    FROM patrons
    JOIN rentals USING (customer_id)
    JOIN inventory USING (inventory_id)
    JOIN films USING (film_id)
    WHERE country IN ('Veldoria', 'Ostrany Isles', 'Zanmeré', 'Nowhereland')
    GROUP BY ALL
)
SELECT *
FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY rental_count DESC, film_id) = 1
ORDER BY country
