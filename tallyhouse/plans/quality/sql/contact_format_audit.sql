-- The names and contacts that break a pattern or a length limit.
WITH fields AS (
    UNPIVOT (
        SELECT 'patrons' AS table_name, customer_id AS record_id, first_name, last_name, email,
               phone, loyalty_card_number
        FROM patrons
        UNION ALL BY NAME
        SELECT 'staff' AS table_name, staff_id AS record_id, first_name, last_name, email, phone
        FROM staff
        UNION ALL BY NAME
        SELECT 'outlets' AS table_name, outlet_id AS record_id, phone FROM outlets
    ) ON COLUMNS(* EXCLUDE (table_name, record_id)) INTO NAME column_name VALUE bad_value
)
SELECT table_name, record_id, column_name, 'pattern' AS rule_name, bad_value
FROM fields
WHERE NOT CASE column_name
    WHEN 'email' THEN bad_value LIKE '%@%.%'
    WHEN 'phone' THEN starts_with(bad_value, '+')
    WHEN 'loyalty_card_number' THEN regexp_full_match(bad_value, 'LCD-[0-9]{10}')
END
UNION ALL
SELECT table_name, record_id, column_name, 'length', bad_value
FROM fields
WHERE length(bad_value) > CASE column_name
    WHEN 'first_name' THEN 80 WHEN 'last_name' THEN 80 WHEN 'email' THEN 150 ELSE 20
END
