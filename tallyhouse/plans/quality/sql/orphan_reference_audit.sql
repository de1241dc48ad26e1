-- Foreign keys without a parent row.
WITH unmatched(table_name, column_name, record_id, missing_id) AS (
    SELECT 'staff', 'outlet_id', staff_id, outlet_id FROM staff
    WHERE outlet_id NOT IN (SELECT outlet_id FROM outlets)
    UNION ALL
    SELECT 'fuel_sales', 'station_id', sale_id, station_id FROM fuel_sales
    WHERE station_id NOT IN (SELECT outlet_id FROM outlets)
    UNION ALL
    SELECT 'inventory', 'store_id', inventory_id, store_id FROM inventory
    WHERE store_id NOT IN (SELECT outlet_id FROM outlets)
    UNION ALL
    SELECT 'fuel_sales', 'employee_id', sale_id, employee_id FROM fuel_sales
    WHERE employee_id NOT IN (SELECT staff_id FROM staff)
    UNION ALL
    SELECT 'rentals', 'staff_id', rental_id, staff_id FROM rentals
    WHERE staff_id NOT IN (SELECT staff_id FROM staff)
    UNION ALL
    SELECT 'payments', 'staff_id', payment_id, staff_id FROM payments
    WHERE staff_id NOT IN (SELECT staff_id FROM staff)
    UNION ALL
    SELECT 'fuel_sales', 'customer_id', sale_id, customer_id FROM fuel_sales
    WHERE customer_id NOT IN (SELECT customer_id FROM patrons)
    UNION ALL
    SELECT 'rentals', 'customer_id', rental_id, customer_id FROM rentals
    WHERE customer_id NOT IN (SELECT customer_id FROM patrons)
    UNION ALL
    SELECT 'payments', 'customer_id', payment_id, customer_id FROM payments
    WHERE customer_id NOT IN (SELECT customer_id FROM patrons)
    UNION ALL
    SELECT 'inventory', 'film_id', inventory_id, film_id FROM inventory
    WHERE film_id NOT IN (SELECT film_id FROM films)
    UNION ALL
    SELECT 'rentals', 'inventory_id', rental_id, inventory_id FROM rentals
    WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory)
    UNION ALL
    SELECT 'payments', 'rental_id', payment_id, rental_id FROM payments
    WHERE rental_id NOT IN (SELECT rental_id FROM rentals)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
