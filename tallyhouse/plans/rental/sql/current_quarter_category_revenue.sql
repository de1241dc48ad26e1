-- Revenue per film category in the quarter of 15 May 2017.
WITH film_category AS (
    SELECT DISTINCT film_id, lower(name) AS category
    FROM films, unnest(categories) AS c(name)
    WHERE name IS NOT NULL
),
earned AS (
    SELECT date_trunc('quarter', payment_date AT TIME ZONE 'UTC')::DATE AS quarter_start,
           category, amount
    FROM payments
    JOIN rentals USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id)
)
SELECT category, sum(amount) AS total_sales_revenue
FROM earned
WHERE quarter_start = DATE '2017-04-01'
GROUP BY ALL
ORDER BY total_sales_revenue DESC, category
