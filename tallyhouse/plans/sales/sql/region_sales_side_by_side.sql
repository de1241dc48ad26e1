-- AMERICA beside EUROPE per month and category in the first quarter of 2000.
WITH sales AS (
    -- By way of text, so that a price like 2.675 is rounded as written and not as stored.
    SELECT o_orderpriority AS channel, o_custkey AS cust_id, o_orderdate, l_partkey,
           l_extendedprice::VARCHAR::DECIMAL(18, 2) AS amount
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE isfinite(l_extendedprice)
),
cells AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS calendar_month, p_type AS prod_category,
           round(sum(amount) FILTER (r_name = 'AMERICA'))::BIGINT AS america,
           round(sum(amount) FILTER (r_name = 'EUROPE'))::BIGINT AS europe
    FROM sales
    JOIN part ON p_partkey = l_partkey
    JOIN customer ON c_custkey = cust_id
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE r_name IN ('AMERICA', 'EUROPE') AND calendar_month BETWEEN '2000-01' AND '2000-03'
    GROUP BY ALL
)
SELECT calendar_month, prod_category,
       format('{:,}', if(europe IS NULL, america, greatest(america, 0))) AS americas_sales,
       format('{:,}', if(america IS NULL, europe, greatest(europe, 0))) AS europe_sales
FROM cells
ORDER BY calendar_month, prod_category NULLS LAST
