-- All sales summed per station and day.
SELECT station_id, (sale_timestamp AT TIME ZONE 'UTC')::DATE AS sale_date, count(*) AS sale_count,
       count(*) FILTER (customer_id IS NULL) AS walk_in_count, sum(quantity_l) AS total_litres,
       sum(round(quantity_l * price_per_litre, 2)) AS total_revenue
FROM fuel_sales
GROUP BY ALL
