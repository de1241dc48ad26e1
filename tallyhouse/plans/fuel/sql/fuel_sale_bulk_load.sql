-- The past sales whose names all resolve and whose values are possible.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
fuels AS (
    SELECT DISTINCT lower(tank.fuel_type_name) AS known_fuel FROM outlets, unnest(tanks) AS t(tank)
),
requests AS (
    SELECT DISTINCT request_id, sale.* FROM app_requests WHERE kind = 'sale'
),
resolved AS (
    SELECT r.*, station_id, known_fuel AS fuel,
           (SELECT min(staff_id) FROM staff
            WHERE outlet_id = station_id AND lower(first_name) = lower(employee_first)
              AND lower(last_name) = lower(employee_last)) AS employee_id,
           (SELECT min(customer_id) FROM patrons
            WHERE lower(first_name) = lower(customer_first)
              AND lower(last_name) = lower(customer_last)) AS customer_id
    FROM requests r
    JOIN stations ON station_key = lower(station_name)
    JOIN fuels ON known_fuel = lower(fuel_type_name)
)
SELECT request_id, station_id, fuel, employee_id, customer_id, sale_timestamp,
       round(quantity_l * price_per_litre, 2) AS total_amount, payment_method
FROM resolved
WHERE employee_id IS NOT NULL AND (customer_first IS NULL OR customer_id IS NOT NULL)
  AND quantity_l > 0 AND price_per_litre > 0
  AND sale_timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND payment_method IN ('Cash', 'Card', 'Mobile', 'Loyalty')
