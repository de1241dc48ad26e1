-- The outcome of each loyalty signup.
WITH requests AS (
    SELECT DISTINCT request_id, received_at, person.* FROM app_requests WHERE kind = 'signup'
),
checked AS (
    SELECT request_id, loyalty_card_number, coalesce(registered_at, received_at) AS registered_at,
           CASE WHEN loyalty_card_number IN (SELECT loyalty_card_number FROM patrons) THEN 'exists'
                WHEN first_name IS NULL OR length(first_name) > 80
                  OR last_name IS NULL OR length(last_name) > 80
                  OR coalesce(r.registered_at, received_at) < TIMESTAMPTZ '2026-01-01 00:00:00+00'
                  OR length(email) > 150 OR email NOT LIKE '%@%.%'
                  OR length(phone) > 20 OR NOT starts_with(phone, '+')
                  OR NOT regexp_full_match(loyalty_card_number, 'LCD-[0-9]{10}') THEN 'invalid'
           END AS refusal
    FROM requests r
),
judged AS (
    SELECT * EXCLUDE (refusal),
           coalesce(refusal, if(loyalty_card_number IS NULL OR row_number() OVER w = 1,
                                'inserted', 'duplicate')) AS outcome
    FROM checked
    WINDOW w AS (PARTITION BY refusal, loyalty_card_number ORDER BY request_id)
)
SELECT *,
       CASE WHEN outcome = 'inserted' THEN
           (SELECT coalesce(max(customer_id), 0) FROM patrons)
           + row_number() OVER (PARTITION BY outcome ORDER BY request_id)
       END AS customer_id
FROM judged
