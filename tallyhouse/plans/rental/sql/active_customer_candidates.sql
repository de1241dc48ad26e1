-- The customers with at least 43 rentals and 43 payments.
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM rentals WHERE customer_id = p.customer_id) AS rental_count,
           (SELECT count(*) FROM payments WHERE customer_id = p.customer_id) AS payment_count
    FROM patrons p
)
SELECT customer_id, first_name, last_name, email, rental_count, payment_count,
       row_number() OVER (ORDER BY rental_count DESC, customer_id) = 1 AS is_target
FROM counted
WHERE least(rental_count, payment_count) >= 43
ORDER BY rental_count DESC, customer_id
