-- The three employees with the most revenue in 2017, and their last store.
WITH taken AS (
    SELECT staff_id, rental_id, sum(amount) OVER (PARTITION BY staff_id) AS total_revenue
    FROM payments
    WHERE year(payment_date AT TIME ZONE 'UTC') = 2017
    QUALIFY payment_date = max(payment_date) OVER (PARTITION BY staff_id)
)
SELECT taken.staff_id, first_name, last_name, total_revenue, min(store_id) AS last_store_id
FROM taken
JOIN staff USING (staff_id)
JOIN rentals USING (rental_id)
JOIN inventory USING (inventory_id)
GROUP BY ALL
ORDER BY total_revenue DESC, taken.staff_id
LIMIT 3
