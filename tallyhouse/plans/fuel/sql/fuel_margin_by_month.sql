-- Monthly revenue per station and fuel against the mean cost of deliveries so far.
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
months AS (
    SELECT station_id, lower(fuel_type_name) AS fuel,
           strftime(sale_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS sale_month,
           sum(quantity_l) AS litres, sum(round(quantity_l * price_per_litre, 2)) AS revenue
    FROM fuel_sales
    GROUP BY ALL
),
costed AS (
    -- Divided as whole numbers, because DuckDB divides decimals in floating point.
    SELECT *, (
        SELECT round((sum(quantity_l * unit_cost) * 1000000)::HUGEINT
                     // (sum(quantity_l) * 100)::HUGEINT * 0.0001, 3)::DECIMAL(6, 3)
        FROM delivered d
        WHERE d.station_id = m.station_id AND d.fuel = m.fuel AND unit_cost > 0
          AND strftime(day, '%Y-%m') <= sale_month
    ) AS unit_cost
    FROM months m
)
SELECT *, round(revenue - litres * unit_cost, 2) AS margin FROM costed
