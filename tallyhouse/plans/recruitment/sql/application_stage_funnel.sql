-- Vacancies, applications and stages reached per company.
WITH entries AS (
    SELECT upper(company_name) AS company_key, upper(job_title) AS title_key,
           [upper(email), upper(job_title)] AS application, entry.status, placement.start_date
    FROM applications LEFT JOIN unnest(status_history) AS h(entry) ON true
    WHERE email IS NOT NULL AND company_name IS NOT NULL AND job_title IS NOT NULL
)
SELECT company_key, count(DISTINCT title_key) AS vacancy_count,
       count(DISTINCT application) AS application_count,
       count(DISTINCT application) FILTER (status = 'submitted') AS submitted_count,
       count(DISTINCT application) FILTER (status = 'review') AS review_count,
       count(DISTINCT application) FILTER (status = 'approved') AS approved_count,
       count(DISTINCT application) FILTER (status = 'rejected') AS rejected_count,
       count(DISTINCT application) FILTER (start_date IS NOT NULL) AS placed_count,
       placed_count / application_count AS placement_rate
FROM entries
GROUP BY company_key
