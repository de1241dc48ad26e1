-- The first valid entry per application, interview type and moment.
SELECT upper(email) AS email_key, upper(company_name) AS company_key,
       upper(job_title) AS title_key, entry.interview_type, entry.scheduled_at, intake_id,
       upper(entry.rep_email) AS rep_key, entry.city_name, entry.meeting_link, entry.outcome
FROM applications, unnest(interviews) WITH ORDINALITY AS i(entry, place)
WHERE email IS NOT NULL AND company_name IS NOT NULL AND job_title IS NOT NULL
  AND entry.rep_email IS NOT NULL AND entry.scheduled_at > TIMESTAMPTZ '2000-01-01 00:00:00+00'
  AND entry.interview_type IN ('phone', 'video', 'on_site', 'technical', 'final')
  AND (entry.outcome IS NULL OR entry.outcome IN ('passed', 'failed', 'no_show', 'pending'))
  AND coalesce(entry.city_name, entry.meeting_link) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY email_key, company_key, title_key, entry.interview_type, entry.scheduled_at
    ORDER BY intake_id, place) = 1
