-- The outcome of each sale request, with the confirmation of the accepted ones.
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
    SELECT r.*, station_id, known_fuel, round(quantity_l * price_per_litre, 2) AS total_amount,
           (SELECT min(staff_id) FROM staff
            WHERE is_active AND outlet_id = station_id AND lower(first_name) = lower(employee_first)
              AND lower(last_name) = lower(employee_last)) AS employee_id,
           (SELECT min(customer_id) FROM patrons p
            WHERE p.loyalty_card_number = r.loyalty_card_number) AS customer_id
    FROM requests r
    LEFT JOIN stations ON station_key = lower(station_name)
    LEFT JOIN fuels ON known_fuel = lower(fuel_type_name)
),
judged AS (
    SELECT request_id,
           CASE WHEN station_id IS NULL THEN 'unknown_station'
                WHEN known_fuel IS NULL THEN 'unknown_fuel'
                WHEN employee_id IS NULL THEN 'unknown_employee'
                WHEN loyalty_card_number IS NOT NULL AND customer_id IS NULL THEN 'unknown_card'
                WHEN quantity_l > 0 AND price_per_litre > 0
                 AND sale_timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
                 AND payment_method IN ('Cash', 'Card', 'Mobile', 'Loyalty') THEN 'accepted'
                ELSE 'invalid' END AS outcome
    FROM resolved
),
booked AS (
    SELECT *, (SELECT coalesce(max(sale_id), 0) FROM fuel_sales)
              + row_number() OVER (ORDER BY request_id) AS sale_id
    FROM resolved JOIN judged USING (request_id)
    WHERE outcome = 'accepted'
)
SELECT request_id, judged.outcome, sale_id, station_id, employee_id, customer_id, total_amount,
       'SUCCESS: sale_id = ' || sale_id || ' | station = "' || station_name
           || '" | fuel = "' || fuel_type_name || '" | litres = ' || quantity_l
           || ' | total = ' || total_amount || ' GEL | method = "' || payment_method || '".'
           AS message
FROM judged LEFT JOIN booked USING (request_id)
