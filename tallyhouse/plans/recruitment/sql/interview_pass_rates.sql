-- Interview outcomes per company and type.
WITH held AS (
    SELECT upper(email) AS email_key, upper(company_name) AS company_key,
           upper(job_title) AS title_key, entry.interview_type, entry.outcome
    FROM applications, unnest(interviews) WITH ORDINALITY AS i(entry, place)
    WHERE email IS NOT NULL AND company_name IS NOT NULL AND job_title IS NOT NULL
      AND entry.scheduled_at IS NOT NULL
      AND entry.interview_type IN ('phone', 'video', 'on_site', 'technical', 'final')
    QUALIFY row_number() OVER (
        PARTITION BY email_key, company_key, title_key, entry.interview_type, entry.scheduled_at
        ORDER BY intake_id, place) = 1
)
SELECT company_key, interview_type, count(*) AS interview_count,
       count(*) FILTER (outcome = 'passed') AS passed_count,
       count(*) FILTER (outcome = 'failed') AS failed_count,
       count(*) FILTER (outcome = 'no_show') AS no_show_count,
       passed_count / nullif(passed_count + failed_count, 0) AS pass_rate
FROM held
GROUP BY company_key, interview_type
