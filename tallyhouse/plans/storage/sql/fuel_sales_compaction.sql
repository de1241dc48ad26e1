-- The sales of each month before and after deleting those before 15 February 2026.
WITH marked AS (
    SELECT *, sale_timestamp >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AS stays FROM fuel_sales
)
SELECT strftime(sale_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS sale_month, count(*) AS rows_before,
       count(*) FILTER (NOT stays) AS rows_deleted, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(quantity_l) FILTER (stays), 0) AS litres_after
FROM marked
GROUP BY ALL
