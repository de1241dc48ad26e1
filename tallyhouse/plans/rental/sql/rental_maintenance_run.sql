-- The rows that the seven maintenance stages insert, update and delete in each table.
WITH wishes AS (
    SELECT DISTINCT request_id, film.* FROM app_requests WHERE kind = 'catalog'
),
new_films AS (
    SELECT (SELECT coalesce(max(film_id), 0) FROM films)
           + row_number() OVER (ORDER BY request_id) AS film_id,
           title
    FROM wishes
    WHERE lower(language_name) IN (SELECT lower(rtrim(language_name, ' ')) FROM films)
      AND lower(title) NOT IN (SELECT lower(title) FROM films) AND trim(title, ' ') <> ''
      AND rental_duration IS NOT NULL AND rental_rate IS NOT NULL AND replacement_cost IS NOT NULL
      AND (release_year BETWEEN 1901 AND 2155 AND rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))
          IS NOT FALSE
),
titles AS (
    SELECT film_id, lower(title) AS title_key FROM films
    UNION ALL
    SELECT film_id, lower(title) FROM new_films
),
wished AS (
    SELECT film_id, actors, categories FROM wishes JOIN titles ON title_key = lower(title)
),
roles AS (
    SELECT film_id, actor.actor_id, [lower(actor.first_name), lower(actor.last_name)] AS name
    FROM films, unnest(actors) AS a(actor)
    WHERE actor.actor_id IS NOT NULL
),
wished_roles AS (
    SELECT film_id, [lower(actor.first_name), lower(actor.last_name)] AS name
    FROM wished, unnest(actors) AS a(actor)
    WHERE actor.first_name IS NOT NULL AND actor.last_name IS NOT NULL
),
new_roles AS (
    SELECT film_id, actor_id, if(actor_id IS NULL, name, NULL)
    FROM wished_roles
    LEFT JOIN (SELECT name, min(actor_id) AS actor_id FROM roles GROUP BY name) USING (name)
    EXCEPT
    SELECT film_id, actor_id, NULL FROM roles
),
genres AS (
    SELECT DISTINCT film_id, lower(name) AS category
    FROM films, unnest(categories) AS c(name)
    WHERE name IS NOT NULL
),
new_genres AS (
    SELECT film_id, lower(name)
    FROM wished, unnest(categories) AS c(name)
    WHERE lower(name) IN (SELECT category FROM genres)
    EXCEPT
    SELECT * FROM genres
),
new_copies AS (
    SELECT film_id, (SELECT min(outlet_id) FROM outlets WHERE kind = 'store') AS store_id
    FROM wished
    WHERE EXISTS (FROM outlets WHERE kind = 'store')
    EXCEPT
    SELECT film_id, store_id FROM inventory
),
asked AS (
    SELECT DISTINCT kind, customer_id FROM app_requests SEMI JOIN patrons USING (customer_id)
),
erased_payments AS (
    SELECT * FROM payments WHERE customer_id IN (SELECT customer_id FROM asked WHERE kind = 'erase')
),
erased_rentals AS (
    SELECT rental_id
    FROM rentals
    WHERE customer_id IN (SELECT customer_id FROM asked WHERE kind = 'erase')
    EXCEPT
    SELECT rental_id FROM payments ANTI JOIN erased_payments USING (payment_id)
),
checkouts AS (
    SELECT customer_id, loan.rental_date, store_id, title_key
    FROM app_requests
    JOIN titles ON title_key = lower(loan.film_title)
    SEMI JOIN (SELECT film_id, store_id FROM inventory UNION FROM new_copies)
        USING (film_id, store_id)
    SEMI JOIN patrons USING (customer_id)
    SEMI JOIN staff ON outlet_id = store_id
    WHERE kind = 'checkout' AND loan.rental_date IS NOT NULL
    EXCEPT
    SELECT customer_id, rental_date, store_id, title_key
    FROM rentals
    ANTI JOIN erased_rentals USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN titles USING (film_id)
),
counts(table_name, rows_before, rows_inserted, rows_updated, rows_deleted) AS (
    SELECT 'films', (SELECT count(*) FROM films), (SELECT count(*) FROM new_films), 0, 0
    UNION ALL
    SELECT 'film_actor', (SELECT count(DISTINCT (film_id, actor_id)) FROM roles),
           (SELECT count(*) FROM new_roles), 0, 0
    UNION ALL
    SELECT 'film_category', (SELECT count(*) FROM genres), (SELECT count(*) FROM new_genres), 0, 0
    UNION ALL
    SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM new_copies), 0, 0
    UNION ALL
    SELECT 'patrons', (SELECT count(*) FROM patrons), 0,
           (SELECT count(*) FROM asked WHERE kind = 'profile'), 0
    UNION ALL
    SELECT 'rentals', (SELECT count(*) FROM rentals), (SELECT count(*) FROM checkouts), 0,
           (SELECT count(*) FROM erased_rentals)
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM checkouts), 0,
           (SELECT count(*) FROM erased_payments)
)
SELECT *, rows_before + rows_inserted - rows_deleted AS rows_after FROM counts
