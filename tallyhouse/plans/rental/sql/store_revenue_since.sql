-- Revenue per store from April 2017 on.
SELECT store_id, address || coalesce(', ' || nullif(trim(address2, ' '), ''), '') AS full_address,
       sum(amount) AS revenue
FROM payments
JOIN rentals USING (rental_id)
JOIN inventory USING (inventory_id)
JOIN outlets ON outlet_id = store_id
WHERE payment_date >= TIMESTAMPTZ '2017-04-01 00:00:00+00'
GROUP BY ALL
ORDER BY revenue DESC, store_id
