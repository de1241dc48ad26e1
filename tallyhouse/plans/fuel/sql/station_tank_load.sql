-- The outcome of each requested tank.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
fuels AS (
    SELECT DISTINCT lower(tank.fuel_type_name) AS known_fuel FROM outlets, unnest(tanks) AS t(tank)
),
requests AS (
    SELECT DISTINCT request_id, station.* FROM app_requests WHERE kind = 'station'
),
wanted AS (
    SELECT request_id, tank_no, station_name, lower(tank.fuel_type_name) AS fuel,
           tank.tank_capacity_l, coalesce(tank.stock_l, 0) AS stock_l
    FROM requests, unnest(tanks) WITH ORDINALITY AS t(tank, tank_no)
),
existing AS (
    SELECT outlet_id, lower(tank.fuel_type_name) AS fuel FROM outlets, unnest(tanks) AS t(tank)
),
checked AS (
    SELECT request_id, tank_no, station_id, fuel, tank_capacity_l, stock_l,
           CASE WHEN station_id IS NULL THEN 'unknown_station'
                WHEN known_fuel IS NULL THEN 'unknown_fuel'
                WHEN tank_capacity_l IS NULL OR tank_capacity_l <= 0
                  OR stock_l NOT BETWEEN 0 AND tank_capacity_l THEN 'invalid'
                WHEN EXISTS (FROM existing e WHERE e.outlet_id = station_id AND e.fuel = w.fuel)
                    THEN 'conflict'
           END AS refusal
    FROM wanted w
    LEFT JOIN stations ON station_key = lower(station_name)
    LEFT JOIN fuels ON known_fuel = fuel
)
SELECT * EXCLUDE (refusal),
       coalesce(refusal, if(row_number() OVER w = 1, 'inserted', 'conflict')) AS outcome
FROM checked
WINDOW w AS (PARTITION BY refusal, station_id, fuel ORDER BY request_id, tank_no)
