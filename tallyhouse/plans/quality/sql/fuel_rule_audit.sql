-- The rules that each incoming fuel record breaks.
WITH parts AS (
    SELECT 'fuel_prices' AS table_name, notice_id AS record_id, * FROM fuel_prices
    UNION ALL BY NAME
    SELECT 'deliveries' AS table_name, note_id AS record_id, delivery_date, line.*
    FROM deliveries LEFT JOIN unnest(fuel_lines) AS l(line) ON true
    UNION ALL BY NAME
    SELECT 'app_requests' AS table_name, request_id AS record_id, sale.*, station.station_status,
           station.opened_date, hire.hire_date, hire.salary, tank.tank_capacity_l, tank.stock_l
    FROM app_requests LEFT JOIN unnest(station.tanks) AS t(tank) ON true
),
checked AS (
    SELECT table_name, record_id,
           least(regular_price, discounted_price, price_per_litre, quantity_l, unit_cost,
                 tank_capacity_l) <= 0 AS positive,
           least(salary, stock_l) < 0 AS not_negative,
           discounted_price >= regular_price AS discount_below_regular,
           stock_l > tank_capacity_l AS stock_within_capacity,
           least(effective_from, delivery_date, sale_timestamp)
               < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS from_2026,
           least(opened_date, hire_date) < DATE '2000-01-01' AS from_2000,
           payment_method NOT IN ('Cash', 'Card', 'Mobile', 'Loyalty')
               OR station_status NOT IN ('Active', 'Inactive', 'Under Maintenance') AS listed
    FROM parts
)
SELECT DISTINCT table_name, record_id, rule_name
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (table_name, record_id))
    INTO NAME rule_name VALUE is_broken
)
WHERE is_broken
