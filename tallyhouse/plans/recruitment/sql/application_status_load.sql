-- The first valid entry per application and status, the current one marked.
WITH history AS (
    SELECT upper(email) AS email_key, upper(company_name) AS company_key,
           upper(job_title) AS title_key, entry.status, intake_id, entry.changed_at, entry.notes
    FROM applications, unnest(status_history) WITH ORDINALITY AS h(entry, place)
    WHERE email IS NOT NULL AND company_name IS NOT NULL AND job_title IS NOT NULL
      AND entry.status IN ('submitted', 'review', 'approved', 'rejected')
      AND entry.changed_at > TIMESTAMPTZ '2000-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY email_key, company_key, title_key, entry.status
        ORDER BY intake_id, place) = 1
)
SELECT *, row_number() OVER latest_first = 1 AS is_active
FROM history
WINDOW latest_first AS (
    PARTITION BY email_key, company_key, title_key
    ORDER BY changed_at DESC,
             list_position(['submitted', 'review', 'approved', 'rejected'], status) DESC)
