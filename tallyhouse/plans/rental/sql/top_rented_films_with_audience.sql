-- The five most rented films and their audience.
SELECT film_id, title, count(*) AS rental_count, rating,
       CASE rating WHEN 'G' THEN 'All ages (0+)' WHEN 'PG' THEN '0+ (parental guidance)'
                   WHEN 'PG-13' THEN '13+' WHEN 'R' THEN '17+' WHEN 'NC-17' THEN '18+'
       END AS expected_age
FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
GROUP BY ALL
ORDER BY rental_count DESC, title, film_id
LIMIT 5
