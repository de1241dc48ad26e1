-- Revenue per film category in the quarter of each of four dates.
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
),
dates(on_date) AS (
    VALUES (DATE '2017-01-01'), (DATE '2017-05-01'), (DATE '2017-12-31'), (DATE '2020-01-01')
)
SELECT on_date, category, sum(amount) AS total_sales_revenue
FROM dates JOIN earned ON quarter_start = date_trunc('quarter', on_date)
GROUP BY ALL
ORDER BY on_date, total_sales_revenue DESC, category
