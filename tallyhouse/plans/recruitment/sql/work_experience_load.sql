-- The first valid entry per candidate and employer.
SELECT upper(email) AS email_key, upper(spell.employer_name) AS employer_key, intake_id,
       spell.job_position, spell.start_date, spell.end_date,
       coalesce(spell.is_current, false) AS is_current
FROM applications, unnest(experience) WITH ORDINALITY AS e(spell, place)
WHERE email IS NOT NULL AND spell.employer_name IS NOT NULL AND spell.job_position IS NOT NULL
  AND spell.start_date IS NOT NULL
  AND (spell.end_date IS NULL
       OR (spell.end_date >= spell.start_date AND spell.is_current IS NOT TRUE))
QUALIFY row_number() OVER (
    PARTITION BY email_key, employer_key
    ORDER BY intake_id, place) = 1
