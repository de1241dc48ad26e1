-- The five best customers of each channel, ties kept.
WITH sales AS (
    -- By way of text, so that a price like 2.675 is rounded as written and not as stored.
    SELECT o_orderpriority AS channel, o_custkey AS cust_id, o_orderdate, l_partkey,
           l_extendedprice::VARCHAR::DECIMAL(18, 2) AS amount
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE isfinite(l_extendedprice)
),
ranked AS (
    SELECT channel, cust_id, c_name AS cust_name, sum(amount) AS spent,
           rank() OVER (PARTITION BY channel ORDER BY sum(amount) DESC) AS cust_rank,
           sum(sum(amount)) OVER (PARTITION BY channel) AS total
    FROM sales JOIN customer ON c_custkey = cust_id
    WHERE channel IS NOT NULL
    GROUP BY channel, cust_id, c_name
)
SELECT channel, cust_id, cust_name, cust_rank, format('{:,.2f}', spent) AS amount_sold,
       round((spent * 1000000000)::HUGEINT // nullif(total * 100, 0)::HUGEINT * 0.00001, 4) || ' %'
           AS sales_percentage
FROM ranked
WHERE cust_rank <= 5
ORDER BY channel, cust_rank, cust_id
