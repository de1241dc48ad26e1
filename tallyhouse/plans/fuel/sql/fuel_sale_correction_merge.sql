-- Every sale after its valid corrections.
WITH requests AS (
    SELECT DISTINCT request_id, sale_id, fix.* FROM app_requests WHERE kind = 'sale_fix'
),
parsed AS (
    SELECT *, trim(new_value, ' ') AS text,
           regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
           -- Digits beyond the fourth decimal cannot change how the third is rounded.
           round(TRY_CAST(regexp_extract(text, '^[+-]?[0-9]+(\.[0-9]{1,4})?') AS DECIMAL(30, 4)), 3)
               AS number,
           CASE WHEN regexp_full_match(
                    text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                          || '([+-]((0\d|1[0-7])(:[0-5]\d)?|18(:00)?))?')
                 AND NOT starts_with(text, '0000')
                THEN TRY_CAST(if(length(text) = 19, text || '+00', text) AS TIMESTAMPTZ)
           END AS moment
    FROM requests
),
judged AS (
    SELECT *, column_name IN ('quantity_l', 'price_per_litre') AS wants_number,
           CASE WHEN column_name IS NULL
                  OR NOT (wants_number OR column_name IN ('sale_timestamp', 'payment_method'))
                    THEN 'column_not_allowed'
                WHEN NOT EXISTS (FROM fuel_sales s WHERE s.sale_id = p.sale_id) THEN 'unknown_sale'
                WHEN new_value IS NULL OR (wants_number AND NOT is_number)
                  OR (column_name = 'sale_timestamp' AND moment IS NULL) THEN 'malformed'
                WHEN wants_number AND (number IS NULL
                  OR abs(number) >= if(column_name = 'quantity_l', 100000, 1000)) THEN 'overflow'
                WHEN (wants_number AND number <= 0)
                  OR (column_name = 'sale_timestamp'
                      AND moment < TIMESTAMPTZ '2026-01-01 00:00:00+00')
                  OR (column_name = 'payment_method'
                      AND new_value NOT IN ('Cash', 'Card', 'Mobile', 'Loyalty'))
                    THEN 'rule_violation'
                ELSE 'applied' END AS outcome
    FROM parsed p
),
fixes AS (
    SELECT sale_id, count(*) AS fix_count,
           arg_max(moment, request_id) FILTER (column_name = 'sale_timestamp') AS moment,
           arg_max(number, request_id) FILTER (column_name = 'quantity_l') AS quantity,
           arg_max(number, request_id) FILTER (column_name = 'price_per_litre') AS price,
           arg_max(new_value, request_id) FILTER (column_name = 'payment_method') AS method
    FROM judged
    WHERE outcome = 'applied'
    GROUP BY sale_id
),
corrected AS (
    SELECT sale_id, coalesce(moment, sale_timestamp) AS sale_timestamp,
           coalesce(quantity, quantity_l)::DECIMAL(8, 3) AS quantity_l,
           coalesce(price, price_per_litre)::DECIMAL(6, 3) AS price_per_litre,
           coalesce(method, payment_method) AS payment_method, fix_count
    FROM fuel_sales LEFT JOIN fixes USING (sale_id)
)
SELECT * EXCLUDE (fix_count), round(quantity_l * price_per_litre, 2) AS total_amount,
       coalesce(fix_count, 0) AS fix_count
FROM corrected
