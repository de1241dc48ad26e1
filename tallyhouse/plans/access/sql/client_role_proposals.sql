-- Login names for the ten most active customers.
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM rentals WHERE customer_id = p.customer_id) AS rental_count,
           (SELECT count(*) FROM payments WHERE customer_id = p.customer_id) AS payment_count
    FROM patrons p
)
SELECT customer_id,
       concat_ws('_', 'client', lower(first_name), lower(last_name)) AS proposed_role_name,
       rental_count, payment_count
FROM counted
WHERE is_active AND rental_count > 0 AND payment_count > 0
ORDER BY rental_count DESC, payment_count DESC, customer_id
LIMIT 10
