-- Each tank's closing stock on every day with a movement.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
notes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM deliveries)
    QUALIFY reference_no IS NULL OR note_id = min(note_id) OVER (PARTITION BY reference_no)
),
delivered AS (
    SELECT station_id, lower(line.fuel_type_name) AS fuel,
           (delivery_date AT TIME ZONE 'UTC')::DATE AS day, line.quantity_l, line.unit_cost
    FROM notes JOIN stations ON station_key = lower(station_name), unnest(fuel_lines) AS l(line)
    WHERE delivery_date IS NOT NULL AND line.quantity_l > 0
),
first_tanks AS (
    SELECT outlet_id AS station_id, lower(tank.fuel_type_name) AS fuel, tank.tank_capacity_l,
           coalesce(tank.stock_l, 0) AS opening
    FROM outlets, unnest(tanks) WITH ORDINALITY AS t(tank, place)
    QUALIFY place = min(place) OVER (PARTITION BY outlet_id, lower(tank.fuel_type_name))
),
days AS (
    SELECT station_id, fuel, day AS stock_date, sum(added) AS delivered_l, sum(taken) AS sold_l
    FROM (
        SELECT station_id, fuel, day, quantity_l::DECIMAL(18, 3) AS added, 0 AS taken
        FROM delivered
        UNION ALL
        SELECT station_id, lower(fuel_type_name), (sale_timestamp AT TIME ZONE 'UTC')::DATE,
               0, quantity_l
        FROM fuel_sales
    )
    GROUP BY ALL
)
SELECT days.*,
       opening + sum(delivered_l - sold_l) OVER (PARTITION BY station_id, fuel ORDER BY stock_date)
           AS closing_l,
       closing_l < 0 OR coalesce(closing_l > tank_capacity_l, false) AS out_of_range
FROM days JOIN first_tanks USING (station_id, fuel)
