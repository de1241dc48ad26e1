-- The payments made within thirty minutes of their rental.
SELECT payment_id, rental_id, rentals.customer_id, rental_date, payment_date, amount
FROM payments JOIN rentals USING (rental_id)
WHERE payment_date BETWEEN rental_date AND rental_date + INTERVAL 30 MINUTE
