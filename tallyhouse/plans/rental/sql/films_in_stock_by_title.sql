-- The copies in stock for each of three title patterns.
WITH patterns(title_pattern) AS (
    VALUES ('%love%'), ('love%'), ('%nonexistent_movie%')
),
last_rentals AS (
    SELECT inventory_id, rental_date, first_name || ' ' || last_name AS customer_name
    FROM rentals LEFT JOIN patrons USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1
),
found AS (
    SELECT title_pattern, inventory_id, title, language_name, customer_name, rental_date
    FROM patterns
    JOIN films ON upper(title) LIKE upper(title_pattern)
    JOIN inventory USING (film_id)
    LEFT JOIN last_rentals USING (inventory_id)
    WHERE inventory_id NOT IN (SELECT inventory_id FROM rentals WHERE return_date IS NULL)
)
SELECT title_pattern,
       row_number() OVER (
           PARTITION BY title_pattern ORDER BY rental_date NULLS LAST, title, inventory_id
       ) AS row_num,
       inventory_id,
       coalesce(title, format('Film with title matching ''{}'' was not found in stock.',
                              title_pattern)) AS film_title,
       trim(language_name, ' ') AS language_name, customer_name, rental_date
FROM patterns LEFT JOIN found USING (title_pattern)
