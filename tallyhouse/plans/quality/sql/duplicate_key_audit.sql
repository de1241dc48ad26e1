-- The records that share a key which should be unique.
WITH keyed AS (
    SELECT 'waybill' AS rule_name, note_id AS record_id, [reference_no] AS parts FROM deliveries
    UNION SELECT 'loyalty_card', customer_id, [loyalty_card_number] FROM patrons
    UNION SELECT 'patron_email', customer_id, [lower(email)] FROM patrons
    UNION SELECT 'station_name', outlet_id, [lower(station_name)] FROM outlets
    UNION SELECT 'film_title', film_id, [lower(title)] FROM films
    UNION SELECT 'employee_name', staff_id,
                 [outlet_id::VARCHAR, lower(first_name), lower(last_name)]
          FROM staff
    UNION SELECT 'price_moment', notice_id,
                 [lower(station_name), lower(fuel_type_name), effective_from::VARCHAR]
          FROM fuel_prices
)
SELECT rule_name, record_id, count(*) OVER w AS group_size, min(record_id) OVER w AS first_record_id
FROM keyed
WHERE list_count(parts) = len(parts)
WINDOW w AS (PARTITION BY rule_name, parts)
QUALIFY group_size > 1
