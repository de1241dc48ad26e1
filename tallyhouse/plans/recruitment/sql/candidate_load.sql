-- Each candidate as their first valid form describes them.
SELECT upper(email) AS email_key, intake_id, email, first_name || ' ' || last_name AS full_name,
       phone, date_of_birth,
       if(preferred_country IS NULL, NULL, upper(preferred_city)) AS city_key,
       if(preferred_city IS NULL, NULL, upper(preferred_country)) AS country_key
FROM applications
WHERE length(email) <= 255 AND length(first_name) <= 100 AND length(last_name) <= 100
  AND (phone IS NULL OR length(phone) <= 30)
QUALIFY row_number() OVER (
    PARTITION BY email_key
    ORDER BY intake_id) = 1
