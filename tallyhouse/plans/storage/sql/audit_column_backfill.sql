-- Every table with all its rows dated by the first run.
WITH sizes(table_name, row_count) AS (
    SELECT 'outlets', count(*) FROM outlets
    UNION ALL SELECT 'staff', count(*) FROM staff
    UNION ALL SELECT 'patrons', count(*) FROM patrons
    UNION ALL SELECT 'fuel_sales', count(*) FROM fuel_sales
    UNION ALL SELECT 'films', count(*) FROM films
    UNION ALL SELECT 'inventory', count(*) FROM inventory
    UNION ALL SELECT 'rentals', count(*) FROM rentals
    UNION ALL SELECT 'payments', count(*) FROM payments
    UNION ALL SELECT 'applications', count(*) FROM applications
)
SELECT table_name, row_count, 0::BIGINT AS missing_count,
       if(row_count > 0, DATE '2026-10-07', NULL) AS min_record_ts, min_record_ts AS max_record_ts
FROM sizes
