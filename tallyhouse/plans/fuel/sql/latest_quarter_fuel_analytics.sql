-- Sales of the latest quarter per region, station and fuel.
WITH latest AS (
    SELECT *, date_trunc('quarter', sale_timestamp AT TIME ZONE 'UTC')::DATE AS quarter_start,
           round(quantity_l * price_per_litre, 2) AS total
    FROM fuel_sales
    QUALIFY quarter_start = max(quarter_start) OVER ()
)
SELECT quarter_start, (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       region_name, station_name, city, fuel_type_name,
       count(*) AS sale_count, round(sum(quantity_l), 2) AS total_litres_sold,
       sum(total) AS total_revenue,
       -- The floating-point mean is cleared of its noise before a half is decided.
       round(avg(total / nullif(quantity_l, 0))::DECIMAL(18, 11), 3) AS avg_price_per_litre,
       count(*) FILTER (payment_method = 'Cash') AS cash_sales,
       count(*) FILTER (payment_method = 'Card') AS card_sales,
       count(*) FILTER (payment_method = 'Mobile') AS mobile_sales,
       count(*) FILTER (payment_method = 'Loyalty') AS loyalty_sales
FROM latest JOIN outlets ON outlet_id = station_id
GROUP BY ALL
