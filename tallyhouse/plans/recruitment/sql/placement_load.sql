-- The first valid placement per application.
SELECT upper(email) AS email_key, upper(company_name) AS company_key,
       upper(job_title) AS title_key, intake_id, placement.*
FROM applications
WHERE email IS NOT NULL AND company_name IS NOT NULL AND job_title IS NOT NULL
  AND placement.start_date > DATE '2000-01-01'
  AND (placement.end_date IS NULL OR placement.end_date > placement.start_date)
  AND placement.salary_agreed > 0 AND placement.placement_fee >= 0
QUALIFY row_number() OVER (
    PARTITION BY email_key, company_key, title_key
    ORDER BY intake_id) = 1
