-- The latest valid price of each fuel at each station.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
fuels AS (
    SELECT DISTINCT lower(tank.fuel_type_name) AS known_fuel FROM outlets, unnest(tanks) AS t(tank)
),
history AS (
    SELECT station_id, known_fuel AS fuel, notice_id, effective_from, regular_price,
           discounted_price
    FROM fuel_prices
    JOIN stations ON station_key = lower(station_name)
    JOIN fuels ON known_fuel = lower(fuel_type_name)
    WHERE regular_price > 0
      AND (discounted_price IS NULL OR (discounted_price > 0 AND discounted_price < regular_price))
      AND effective_from >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY station_id, known_fuel, effective_from ORDER BY notice_id) = 1
)
SELECT *
FROM history
QUALIFY effective_from = max(effective_from) OVER (PARTITION BY station_id, fuel)
