-- What becomes of each payment and rental of the customers to erase.
WITH erased AS (
    SELECT customer_id
    FROM patrons
    WHERE customer_id IN (SELECT customer_id FROM app_requests WHERE kind = 'erase')
)
SELECT 'payment' AS source_table, payment_id AS record_id, customer_id, 'deleted' AS outcome
FROM payments JOIN erased USING (customer_id)
UNION ALL
SELECT 'rental', rental_id, customer_id,
       if(rental_id IN (SELECT rental_id FROM payments ANTI JOIN erased USING (customer_id)),
          'blocked', 'deleted')
FROM rentals JOIN erased USING (customer_id)
