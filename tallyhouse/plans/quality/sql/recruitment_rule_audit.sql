-- The rules that each intake form breaks.
WITH checked AS (
    SELECT intake_id,
           job.employment_type NOT IN ('full_time', 'part_time', 'contract', 'internship')
               OR job.work_mode NOT IN ('on_site', 'remote', 'hybrid') AS listed,
           job.salary_min < 0 OR placement.placement_fee < 0 OR placement.salary_agreed <= 0
               AS amount,
           job.salary_max < job.salary_min OR placement.end_date <= placement.start_date AS "order",
           least(applied_at, job.posted_at) <= TIMESTAMPTZ '2000-01-01 00:00:00+00'
               OR placement.start_date <= DATE '2000-01-01' AS after_2000
    FROM applications
    UNION ALL BY NAME
    SELECT intake_id,
           e.proficiency_level NOT IN ('beginner', 'intermediate', 'advanced', 'expert')
               OR e.category NOT IN ('technical', 'soft', 'language', 'domain', 'other') AS listed
    FROM applications, unnest(skills) AS t(e)
    UNION ALL BY NAME
    SELECT intake_id, e.end_date < e.start_date AS "order",
           e.is_current AND e.end_date IS NOT NULL AS current_job
    FROM applications, unnest(experience) AS t(e)
    UNION ALL BY NAME
    SELECT intake_id, e.price < 0 AS amount, e.active_to < e.active_from AS "order",
           e.status NOT IN ('assigned', 'in_progress', 'completed', 'cancelled') AS listed
    FROM applications, unnest(services) AS t(e)
    UNION ALL BY NAME
    SELECT intake_id, e.status NOT IN ('submitted', 'review', 'approved', 'rejected') AS listed,
           e.changed_at <= TIMESTAMPTZ '2000-01-01 00:00:00+00' AS after_2000
    FROM applications, unnest(status_history) AS t(e)
    UNION ALL BY NAME
    SELECT intake_id,
           e.interview_type NOT IN ('phone', 'video', 'on_site', 'technical', 'final')
               OR e.outcome NOT IN ('passed', 'failed', 'no_show', 'pending') AS listed,
           e.scheduled_at <= TIMESTAMPTZ '2000-01-01 00:00:00+00' AS after_2000,
           e.city_name IS NULL AND e.meeting_link IS NULL AS place_or_link
    FROM applications, unnest(interviews) AS t(e)
)
SELECT DISTINCT intake_id, rule_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE intake_id) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
