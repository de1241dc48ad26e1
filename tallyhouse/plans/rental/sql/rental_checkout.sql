-- The outcome of each checkout request.
WITH requests AS (
    SELECT DISTINCT request_id, customer_id, store_id, lower(loan.film_title) AS title,
           loan.rental_date
    FROM app_requests
    WHERE kind = 'checkout'
),
copies AS (
    SELECT inventory_id, store_id, lower(title) AS title, rental_rate
    FROM inventory JOIN films USING (film_id)
),
resolved AS (
    SELECT *,
           (SELECT min(inventory_id) FROM copies c
            WHERE c.store_id = r.store_id AND c.title = r.title) AS inventory_id,
           (SELECT min(staff_id) FROM staff WHERE outlet_id = r.store_id) AS staff_id
    FROM requests r
),
checked AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM patrons p WHERE p.customer_id = r.customer_id)
                    THEN 'unknown_customer'
                WHEN inventory_id IS NULL THEN 'no_copy'
                WHEN rental_date IS NULL OR staff_id IS NULL THEN 'invalid'
                WHEN EXISTS (
                    FROM rentals l JOIN copies c USING (inventory_id)
                    WHERE l.customer_id = r.customer_id AND l.rental_date = r.rental_date
                      AND c.store_id = r.store_id AND c.title = r.title) THEN 'exists'
           END AS refusal
    FROM resolved r
),
judged AS (
    SELECT *, coalesce(refusal, if(row_number() OVER w = 1, 'rented', 'exists')) AS outcome
    FROM checked
    WINDOW w AS (PARTITION BY refusal, customer_id, rental_date, inventory_id ORDER BY request_id)
),
booked AS (
    SELECT request_id, inventory_id, staff_id, rental_rate AS amount,
           rental_date + INTERVAL 30 MINUTE AS payment_date,
           greatest((SELECT max(rental_id) FROM rentals), (SELECT max(rental_id) FROM payments), 0)
           + row_number() OVER (ORDER BY request_id) AS rental_id,
           greatest((SELECT max(payment_id) FROM payments), 0)
           + row_number() OVER (ORDER BY request_id) AS payment_id
    FROM judged JOIN copies USING (inventory_id)
    WHERE outcome = 'rented'
)
SELECT request_id, outcome, booked.* EXCLUDE (request_id)
FROM judged LEFT JOIN booked USING (request_id)
