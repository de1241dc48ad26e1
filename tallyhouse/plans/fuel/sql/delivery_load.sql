-- The outcome and the totals of each delivery note.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
fuels AS (
    SELECT DISTINCT lower(tank.fuel_type_name) AS known_fuel FROM outlets, unnest(tanks) AS t(tank)
),
checked AS (
    SELECT DISTINCT note_id, station_id, reference_no, fuel_lines,
           CASE WHEN station_id IS NULL THEN 'unknown_station'
                WHEN supplier_name IS NULL OR delivery_date IS NULL
                  OR delivery_date < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'invalid'
           END AS refusal
    FROM deliveries LEFT JOIN stations ON station_key = lower(station_name)
),
judged AS (
    SELECT *, coalesce(refusal, if(reference_no IS NULL OR row_number() OVER w = 1,
                                   'inserted', 'duplicate')) AS outcome
    FROM checked
    WINDOW w AS (PARTITION BY refusal, reference_no ORDER BY note_id)
),
items AS (
    SELECT note_id, line.quantity_l, line.unit_cost
    FROM judged, unnest(fuel_lines) WITH ORDINALITY AS l(line, place)
    WHERE outcome = 'inserted' AND line.quantity_l > 0 AND line.unit_cost > 0
      AND lower(line.fuel_type_name) IN (SELECT known_fuel FROM fuels)
    QUALIFY place = min(place) OVER (PARTITION BY note_id, lower(line.fuel_type_name))
)
SELECT note_id, station_id, outcome, count(quantity_l) AS item_count,
       coalesce(sum(quantity_l), 0) AS total_litres,
       coalesce(round(sum(quantity_l * unit_cost), 2), 0) AS total_cost
FROM judged LEFT JOIN items USING (note_id)
GROUP BY ALL
