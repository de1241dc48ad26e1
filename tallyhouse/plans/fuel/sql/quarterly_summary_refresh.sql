-- All sales summed per quarter, station and fuel.
SELECT date_trunc('quarter', sale_timestamp AT TIME ZONE 'UTC')::DATE AS quarter_start,
       station_id, fuel_type_name, count(*) AS sale_count, sum(quantity_l) AS total_litres,
       sum(round(quantity_l * price_per_litre, 2)) AS total_revenue,
       max(sale_timestamp) AS last_sale_at
FROM fuel_sales
GROUP BY ALL
