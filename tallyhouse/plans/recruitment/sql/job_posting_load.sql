-- Each vacancy as its first valid form describes it.
SELECT upper(company_name) AS company_key, upper(job_title) AS title_key, intake_id, job.city_name,
       job.salary_min, job.salary_max, job.employment_type, job.work_mode, job.posted_at
FROM applications
WHERE company_name IS NOT NULL AND job_title IS NOT NULL
  AND job.employment_type IN ('full_time', 'part_time', 'contract', 'internship')
  AND job.work_mode IN ('on_site', 'remote', 'hybrid')
  AND job.posted_at > TIMESTAMPTZ '2000-01-01 00:00:00+00'
  AND (job.salary_min < 0 OR job.salary_max < job.salary_min) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY company_key, title_key
    ORDER BY intake_id) = 1
