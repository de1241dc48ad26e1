-- The outcome of each return, and the date that its rental ends up with.
WITH requests AS (
    SELECT DISTINCT request_id, rental_id, loan.return_date AS sent
    FROM app_requests
    WHERE kind = 'return'
),
checked AS (
    SELECT request_id, rental_id, sent, return_date AS stored,
           CASE WHEN rental_date IS NULL THEN 'unknown_rental'
                WHEN sent IS NULL OR sent < rental_date THEN 'invalid'
                WHEN return_date IS NOT NULL THEN 'already_returned'
           END AS refusal
    FROM requests LEFT JOIN rentals USING (rental_id)
),
judged AS (
    SELECT *,
           coalesce(refusal, if(row_number() OVER w = 1, 'closed', 'already_returned')) AS outcome
    FROM checked
    WINDOW w AS (PARTITION BY refusal, rental_id ORDER BY request_id)
)
SELECT request_id, rental_id, outcome,
       coalesce(stored, max(sent) FILTER (outcome = 'closed') OVER (PARTITION BY rental_id))
           AS return_date
FROM judged
