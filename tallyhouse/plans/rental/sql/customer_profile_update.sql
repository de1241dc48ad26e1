-- The customers with a profile request, after all their requests.
WITH requests AS (
    SELECT DISTINCT request_id, received_at, customer_id, person
    FROM app_requests
    WHERE kind = 'profile'
)
SELECT customer_id,
       coalesce(arg_max(person.first_name, request_id), any_value(p.first_name)) AS first_name,
       coalesce(arg_max(person.last_name, request_id), any_value(p.last_name)) AS last_name,
       coalesce(arg_max(person.email, request_id), any_value(p.email)) AS email,
       coalesce(arg_max(person.phone, request_id), any_value(p.phone)) AS phone,
       coalesce(arg_max(person.address, request_id), any_value(p.address)) AS address,
       true AS is_active, arg_max(received_at, request_id) AS last_update,
       count(*) AS request_count
FROM patrons p JOIN requests USING (customer_id)
GROUP BY customer_id
