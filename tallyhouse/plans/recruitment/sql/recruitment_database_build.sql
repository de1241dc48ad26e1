-- The size of each of the fifteen tables.
WITH forms AS (
    SELECT *, upper(email) AS who, upper(company_name) AS company, upper(job_title) AS title,
           TIMESTAMPTZ '2000-01-01 00:00:00+00' AS placeholder
    FROM applications
),
cities AS (
    SELECT *
    FROM (
        SELECT upper(preferred_country) AS country, upper(preferred_city) AS city FROM forms
        UNION
        SELECT upper(job.country_name), upper(job.city_name) FROM forms
    )
    WHERE country IS NOT NULL AND city IS NOT NULL
),
known_skills AS (
    SELECT DISTINCT upper(e.skill_name) AS name
    FROM forms, unnest(skills) AS t(e)
    WHERE e.category IS NULL OR e.category IN ('technical', 'soft', 'language', 'domain', 'other')
),
known_services AS (
    SELECT DISTINCT upper(e.service_name) AS name
    FROM forms, unnest(services) AS t(e)
    WHERE e.price >= 0
),
candidates AS (
    SELECT DISTINCT who
    FROM forms
    WHERE length(email) <= 255 AND length(first_name) <= 100 AND length(last_name) <= 100
      AND (phone IS NULL OR length(phone) <= 30)
),
jobs AS (
    SELECT DISTINCT company, title
    FROM forms
    WHERE company IS NOT NULL AND title IS NOT NULL AND job.posted_at > placeholder
      AND job.employment_type IN ('full_time', 'part_time', 'contract', 'internship')
      AND job.work_mode IN ('on_site', 'remote', 'hybrid')
      AND (job.salary_min < 0 OR job.salary_max < job.salary_min) IS NOT TRUE
),
candidate_forms AS (
    SELECT * FROM forms SEMI JOIN candidates USING (who)
),
applied AS (
    SELECT DISTINCT who, company, title
    FROM candidate_forms SEMI JOIN jobs USING (company, title)
    WHERE applied_at > placeholder
),
applied_forms AS (
    SELECT * FROM forms SEMI JOIN applied USING (who, company, title)
),
sizes(table_name, row_count) AS (
    SELECT 'countries', count(DISTINCT country) FROM cities
    UNION ALL SELECT 'cities', count(*) FROM cities
    UNION ALL SELECT 'skills', count(name) FROM known_skills
    UNION ALL SELECT 'services', count(name) FROM known_services
    UNION ALL SELECT 'companies', count(DISTINCT company) FROM forms
    UNION ALL SELECT 'candidates', count(*) FROM candidates
    UNION ALL SELECT 'jobs', count(*) FROM jobs
    UNION ALL SELECT 'applications', count(*) FROM applied
    UNION ALL
    SELECT 'company_representatives', count(DISTINCT upper(e.rep_email))
    FROM forms, unnest(interviews) AS t(e)
    WHERE company IS NOT NULL
    UNION ALL
    SELECT 'candidate_skills', count(DISTINCT (who, upper(e.skill_name)))
    FROM candidate_forms, unnest(skills) AS t(e)
    WHERE upper(e.skill_name) IN (SELECT name FROM known_skills)
      AND e.proficiency_level IN ('beginner', 'intermediate', 'advanced', 'expert')
    UNION ALL
    SELECT 'work_experience', count(DISTINCT (who, upper(e.employer_name)))
    FROM candidate_forms, unnest(experience) AS t(e)
    WHERE e.employer_name IS NOT NULL AND e.job_position IS NOT NULL AND e.start_date IS NOT NULL
      AND (e.end_date IS NULL OR (e.end_date >= e.start_date AND e.is_current IS NOT TRUE))
    UNION ALL
    SELECT 'candidate_services',
           count(DISTINCT (who, upper(e.service_name), coalesce(e.status, 'assigned')))
    FROM candidate_forms, unnest(services) AS t(e)
    WHERE upper(e.service_name) IN (SELECT name FROM known_services) AND e.active_from IS NOT NULL
      AND (e.status IS NULL OR e.status IN ('assigned', 'in_progress', 'completed', 'cancelled'))
      AND (e.active_to IS NULL OR e.active_to >= e.active_from)
    UNION ALL
    SELECT 'application_status_history', count(DISTINCT (who, company, title, e.status))
    FROM applied_forms, unnest(status_history) AS t(e)
    WHERE e.status IN ('submitted', 'review', 'approved', 'rejected') AND e.changed_at > placeholder
    UNION ALL
    SELECT 'interviews', count(DISTINCT (who, company, title, e.interview_type, e.scheduled_at))
    FROM applied_forms, unnest(interviews) AS t(e)
    WHERE e.rep_email IS NOT NULL AND e.scheduled_at > placeholder
      AND e.interview_type IN ('phone', 'video', 'on_site', 'technical', 'final')
      AND (e.outcome IS NULL OR e.outcome IN ('passed', 'failed', 'no_show', 'pending'))
      AND coalesce(e.city_name, e.meeting_link) IS NOT NULL
    UNION ALL
    SELECT 'placements', count(DISTINCT (who, company, title))
    FROM applied_forms
    WHERE placement.start_date > DATE '2000-01-01'
      AND (placement.end_date IS NULL OR placement.end_date > placement.start_date)
      AND placement.salary_agreed > 0 AND placement.placement_fee >= 0
)
SELECT *, 0::BIGINT AS orphan_count, 0::BIGINT AS missing_record_ts FROM sizes
