-- The outcome of each form, and the form that stands for its application.
WITH forms AS (
    SELECT DISTINCT intake_id, applied_at,
           upper(email) AS email_key, upper(company_name) AS company_key,
           upper(job_title) AS title_key
    FROM applications
),
valid AS (
    SELECT intake_id, first(intake_id) OVER w AS kept_intake_id,
           first(applied_at) OVER w AS applied_at
    FROM forms
    WHERE email_key || company_key || title_key IS NOT NULL
      AND applied_at > TIMESTAMPTZ '2000-01-01 00:00:00+00'
    WINDOW w AS (PARTITION BY email_key, company_key, title_key ORDER BY intake_id)
)
SELECT intake_id,
       CASE WHEN email_key || company_key || title_key IS NULL THEN 'incomplete'
            WHEN kept_intake_id IS NULL THEN 'invalid'
            WHEN kept_intake_id < intake_id THEN 'duplicate'
            ELSE 'inserted' END AS outcome,
       kept_intake_id, valid.applied_at
FROM forms LEFT JOIN valid USING (intake_id)
