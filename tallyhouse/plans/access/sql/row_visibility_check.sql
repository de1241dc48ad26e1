-- How many rows each login sees, and whose they are.
WITH owners AS (
    SELECT principal_name, min(customer_id) AS customer_id, count(customer_id) AS match_count
    FROM (SELECT DISTINCT principal_name FROM app_requests WHERE kind = 'access')
    LEFT JOIN patrons
        ON lower(split_part(principal_name, '_', 2)) = lower(first_name)
       AND lower(split_part(principal_name, '_', 3)) = lower(last_name)
    WHERE principal_name IS NOT NULL
    GROUP BY principal_name
)
SELECT principal_name, 'rental' AS source_table, count(rental_id) AS visible_rows,
       min(r.customer_id) AS min_customer_id, max(r.customer_id) AS max_customer_id
FROM owners o LEFT JOIN rentals r ON r.customer_id = o.customer_id
GROUP BY principal_name
UNION ALL
SELECT principal_name, 'payment', count(payment_id), min(p.customer_id), max(p.customer_id)
FROM owners o LEFT JOIN payments p ON p.customer_id = o.customer_id
GROUP BY principal_name
