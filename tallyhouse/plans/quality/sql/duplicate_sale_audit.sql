-- The sales that repeat an earlier one in all but the id.
SELECT sale_id, min(sale_id) OVER same_sale AS original_sale_id, station_id,
       round(quantity_l * price_per_litre, 2) AS excess_amount
FROM fuel_sales
WINDOW same_sale AS (
    PARTITION BY station_id, fuel_type_name, employee_id, customer_id, sale_timestamp, quantity_l,
                 price_per_litre, payment_method)
QUALIFY sale_id > original_sale_id
