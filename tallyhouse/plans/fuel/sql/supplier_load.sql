-- One supplier per name, from its first well-formed note.
WITH firsts AS (
    SELECT *
    FROM deliveries
    WHERE supplier_name IS NOT NULL
      AND (supplier_phone IS NULL OR starts_with(supplier_phone, '+'))
      AND (supplier_email IS NULL OR supplier_email LIKE '%@%.%')
    QUALIFY row_number() OVER (PARTITION BY lower(supplier_name) ORDER BY note_id) = 1
)
SELECT lower(supplier_name) AS supplier_key, row_number() OVER (ORDER BY note_id) AS supplier_id,
       note_id, supplier_name, supplier_phone AS contact_phone, supplier_email AS contact_email,
       coalesce(supplier_country, 'Georgia') AS country
FROM firsts
