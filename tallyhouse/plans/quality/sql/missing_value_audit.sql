-- Missing values per required field of the feeds.
WITH flags AS (
    UNPIVOT (
        SELECT DISTINCT 'fuel_prices' AS table_name, notice_id AS id,
               COLUMNS(['station_name', 'fuel_type_name', 'regular_price', 'effective_from'])
                   IS NULL
        FROM fuel_prices
        UNION ALL BY NAME
        SELECT DISTINCT 'deliveries' AS table_name, note_id AS id,
               COLUMNS(['station_name', 'supplier_name', 'delivery_date']) IS NULL
        FROM deliveries
        UNION ALL BY NAME
        SELECT DISTINCT 'applications' AS table_name, intake_id AS id,
               COLUMNS('^(applied_at|email|first_name|last_name|company_name|job_title)$') IS NULL,
               COLUMNS('^(employment_type|work_mode|posted_at)$') IS NULL AS "job.\1"
        FROM (SELECT *, job.* FROM applications)
        UNION ALL BY NAME
        SELECT DISTINCT 'app_requests' AS table_name, request_id AS id,
               COLUMNS('^(.*_name|employee_.*|sale_timestamp|quantity_l|price_.*|payment_.*)$')
                   IS NULL AS "sale.\1"
        FROM (SELECT request_id, sale.* FROM app_requests WHERE kind = 'sale')
    ) ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE is_missing
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (is_missing) AS missing_count
FROM flags
GROUP BY ALL
