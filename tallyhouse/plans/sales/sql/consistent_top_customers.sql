-- The customers in the top 300 of a channel in 1998, 1999 and 2001.
WITH sales AS (
    -- By way of text, so that a price like 2.675 is rounded as written and not as stored.
    SELECT o_orderpriority AS channel, o_custkey AS cust_id, o_orderdate, l_partkey,
           l_extendedprice::VARCHAR::DECIMAL(18, 2) AS amount
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE isfinite(l_extendedprice)
),
best AS (
    SELECT channel, cust_id, year(o_orderdate) AS year, sum(amount) AS spent
    FROM sales
    WHERE year IN (1998, 1999, 2001) AND channel IS NOT NULL AND cust_id IS NOT NULL
    GROUP BY channel, cust_id, year
    QUALIFY rank() OVER (PARTITION BY channel, year ORDER BY spent DESC) <= 300
)
SELECT channel, cust_id, c_name AS cust_name, format('{:,.2f}', sum(spent)) AS amount_sold
FROM best JOIN customer ON c_custkey = cust_id
GROUP BY channel, cust_id, c_name
HAVING count(*) = 3
ORDER BY channel, sum(spent) DESC, cust_id
