-- The rentals and payments that each login sees.
WITH owners AS (
    SELECT principal_name, min(customer_id) AS customer_id, count(customer_id) AS match_count
    FROM (SELECT DISTINCT principal_name FROM app_requests WHERE kind = 'access')
    LEFT JOIN patrons
        ON lower(split_part(principal_name, '_', 2)) = lower(first_name)
       AND lower(split_part(principal_name, '_', 3)) = lower(last_name)
    WHERE principal_name IS NOT NULL
    GROUP BY principal_name
)
SELECT principal_name, 'rental' AS source_table, rental_id AS record_id, customer_id,
       rental_date AS happened_at, return_date, NULL::DECIMAL(5, 2) AS amount
FROM owners JOIN rentals USING (customer_id)
UNION ALL
SELECT principal_name, 'payment', payment_id, customer_id, payment_date, NULL, amount
FROM owners JOIN payments USING (customer_id)
