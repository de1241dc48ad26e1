-- The customer behind each login.
WITH owners AS (
    SELECT principal_name, min(customer_id) AS customer_id, count(customer_id) AS match_count
    FROM (SELECT DISTINCT principal_name FROM app_requests WHERE kind = 'access')
    LEFT JOIN patrons
        ON lower(split_part(principal_name, '_', 2)) = lower(first_name)
       AND lower(split_part(principal_name, '_', 3)) = lower(last_name)
    WHERE principal_name IS NOT NULL
    GROUP BY principal_name
)
SELECT * FROM owners
