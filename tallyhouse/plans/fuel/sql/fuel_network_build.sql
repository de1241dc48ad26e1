-- The size of each of the twelve tables.
WITH built AS (
    SELECT * FROM outlets
    WHERE kind = 'station' AND station_name IS NOT NULL AND region_name IS NOT NULL
),
stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM built
    GROUP BY ALL
),
station_fuel AS (
    SELECT DISTINCT outlet_id, lower(tank.fuel_type_name) AS fuel
    FROM built, unnest(tanks) AS t(tank)
    WHERE fuel IS NOT NULL
),
employees AS (
    SELECT * FROM staff SEMI JOIN built USING (outlet_id) WHERE role_name IS NOT NULL
),
prices AS (
    SELECT DISTINCT station_id, lower(fuel_type_name), effective_from
    FROM fuel_prices JOIN stations ON station_key = lower(station_name)
    WHERE lower(fuel_type_name) IN (SELECT fuel FROM station_fuel) AND regular_price > 0
      AND (discounted_price IS NULL OR (discounted_price > 0 AND discounted_price < regular_price))
      AND effective_from >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
notes AS (
    SELECT DISTINCT note_id, fuel_lines
    FROM deliveries JOIN stations ON station_key = lower(station_name)
    WHERE supplier_name IS NOT NULL AND delivery_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY reference_no IS NULL OR note_id = min(note_id) OVER (PARTITION BY reference_no)
),
items AS (
    SELECT DISTINCT note_id, lower(line.fuel_type_name)
    FROM notes, unnest(fuel_lines) AS l(line)
    WHERE line.quantity_l > 0 AND line.unit_cost > 0
      AND lower(line.fuel_type_name) IN (SELECT fuel FROM station_fuel)
),
sales AS (
    SELECT sale_id
    FROM fuel_sales
    WHERE quantity_l > 0 AND price_per_litre > 0
      AND sale_timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
      AND station_id IN (SELECT outlet_id FROM built)
      AND lower(fuel_type_name) IN (SELECT fuel FROM station_fuel)
      AND employee_id IN (SELECT staff_id FROM employees)
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM patrons))
),
sizes(table_name, row_count) AS (
    SELECT 'regions', count(DISTINCT lower(region_name)) FROM built
    UNION ALL SELECT 'fuel_types', count(DISTINCT fuel) FROM station_fuel
    UNION ALL SELECT 'employee_roles', count(DISTINCT lower(role_name)) FROM employees
    UNION ALL SELECT 'suppliers', count(DISTINCT lower(supplier_name)) FROM deliveries
    UNION ALL SELECT 'stations', count(*) FROM built
    UNION ALL SELECT 'customers', count(*) FROM patrons
    UNION ALL SELECT 'station_fuel', count(*) FROM station_fuel
    UNION ALL SELECT 'fuel_prices', count(*) FROM prices
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'deliveries', count(*) FROM notes
    UNION ALL SELECT 'delivery_items', count(*) FROM items
    UNION ALL SELECT 'fuel_sales', count(*) FROM sales
)
SELECT *, 0::BIGINT AS orphan_count FROM sizes
