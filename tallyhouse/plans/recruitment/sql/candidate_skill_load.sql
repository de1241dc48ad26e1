-- The first valid entry per candidate and skill.
SELECT upper(email) AS email_key, upper(skill.skill_name) AS skill_key, intake_id,
       skill.proficiency_level, skill.acquired_date
FROM applications, unnest(skills) WITH ORDINALITY AS s(skill, place)
WHERE email IS NOT NULL AND skill.skill_name IS NOT NULL
  AND skill.proficiency_level IN ('beginner', 'intermediate', 'advanced', 'expert')
QUALIFY row_number() OVER (
    PARTITION BY email_key, skill_key
    ORDER BY intake_id, place) = 1
