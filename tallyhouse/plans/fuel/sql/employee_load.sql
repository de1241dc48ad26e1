-- The outcome of each hire.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
requests AS (
    SELECT DISTINCT request_id, hire.* FROM app_requests WHERE kind = 'hire'
),
judged AS (
    SELECT request_id, station_id,
           CASE WHEN role_name IS NULL OR lower(role_name) NOT IN
                    ('cashier', 'manager', 'technician', 'security', 'supervisor')
                    THEN 'unknown_role'
                WHEN station_id IS NULL THEN 'unknown_station'
                WHEN EXISTS (
                    FROM staff s
                    WHERE s.outlet_id = station_id AND lower(s.first_name) = lower(r.first_name)
                      AND lower(s.last_name) = lower(r.last_name)) THEN 'exists'
                WHEN first_name IS NULL OR last_name IS NULL OR hire_date IS NULL
                  OR salary IS NULL OR salary < 0 OR hire_date < DATE '2000-01-01'
                  OR email NOT LIKE '%@%.%' OR NOT starts_with(phone, '+') THEN 'invalid'
                ELSE 'inserted' END AS outcome
    FROM requests r LEFT JOIN stations ON station_key = lower(station_name)
)
SELECT *,
       CASE WHEN outcome = 'inserted' THEN
           (SELECT coalesce(max(staff_id), 0) FROM staff)
           + row_number() OVER (PARTITION BY outcome ORDER BY request_id)
       END AS staff_id
FROM judged
