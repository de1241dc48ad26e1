-- The number of payments and rentals of each customer to erase.
WITH erased AS (
    SELECT customer_id
    FROM patrons
    WHERE customer_id IN (SELECT customer_id FROM app_requests WHERE kind = 'erase')
)
SELECT customer_id, 'payment' AS source_table, count(payment_id) AS records_to_delete
FROM erased LEFT JOIN payments USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT customer_id, 'rental', count(rental_id)
FROM erased LEFT JOIN rentals USING (customer_id)
GROUP BY customer_id
