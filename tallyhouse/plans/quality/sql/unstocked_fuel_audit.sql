-- The fuels that occur at a station without a tank for them.
WITH stations AS (
    SELECT lower(station_name) AS station_key, min(outlet_id) AS station_id
    FROM outlets
    GROUP BY ALL
),
mentions AS (
    SELECT 'fuel_prices' AS source_table, station_id, lower(fuel_type_name) AS fuel,
           notice_id AS record_id
    FROM fuel_prices JOIN stations ON station_key = lower(station_name)
    UNION
    SELECT 'deliveries', station_id, lower(line.fuel_type_name), note_id
    FROM deliveries JOIN stations ON station_key = lower(station_name),
         unnest(fuel_lines) AS l(line)
    UNION
    SELECT 'fuel_sales', station_id, lower(fuel_type_name), sale_id
    FROM fuel_sales JOIN outlets ON outlet_id = station_id
),
stocked AS (
    SELECT outlet_id AS station_id, lower(tank.fuel_type_name) AS fuel
    FROM outlets, unnest(tanks) AS t(tank)
)
SELECT source_table, station_id, fuel, count(*) AS record_count, min(record_id) AS first_record_id
FROM mentions ANTI JOIN stocked USING (station_id, fuel)
WHERE fuel IS NOT NULL
GROUP BY ALL
