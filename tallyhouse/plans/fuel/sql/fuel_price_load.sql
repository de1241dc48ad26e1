-- The outcome of each price notice when loaded into an empty history.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
fuels AS (
    SELECT DISTINCT lower(tank.fuel_type_name) AS known_fuel FROM outlets, unnest(tanks) AS t(tank)
),
checked AS (
    SELECT DISTINCT notice_id, station_id, lower(fuel_type_name) AS fuel, effective_from,
           regular_price, discounted_price,
           CASE WHEN station_id IS NULL THEN 'unknown_station'
                WHEN known_fuel IS NULL THEN 'unknown_fuel'
                WHEN regular_price IS NULL OR regular_price <= 0
                  OR discounted_price <= 0 OR discounted_price >= regular_price
                  OR effective_from IS NULL
                  OR effective_from < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'invalid'
           END AS refusal
    FROM fuel_prices
    LEFT JOIN stations ON station_key = lower(station_name)
    LEFT JOIN fuels ON known_fuel = lower(fuel_type_name)
)
SELECT * EXCLUDE (refusal),
       coalesce(refusal, if(notice_id = min(notice_id) OVER w, 'inserted', 'conflict')) AS outcome
FROM checked
WINDOW w AS (PARTITION BY refusal, station_id, fuel, effective_from)
