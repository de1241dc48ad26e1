-- The copies that the catalogue requests add to the first store.
WITH wanted AS (
    SELECT film_id, (SELECT min(outlet_id) FROM outlets WHERE kind = 'store') AS store_id
    FROM films
    WHERE lower(title) IN (SELECT lower(film.title) FROM app_requests WHERE kind = 'catalog')
)
SELECT film_id, store_id,
       (SELECT coalesce(max(inventory_id), 0) FROM inventory)
       + row_number() OVER (ORDER BY film_id) AS inventory_id
FROM wanted ANTI JOIN inventory USING (film_id, store_id)
WHERE store_id IS NOT NULL
