-- The candidates who are at least intermediate in ledger and in freight planning.
WITH levels(level_name, level) AS (
    VALUES ('intermediate', 2), ('advanced', 3), ('expert', 4)
),
best AS (
    SELECT upper(email) AS email_key, upper(skill.skill_name) AS skill_key, max(level) AS level
    FROM (SELECT email, unnest(skills) AS skill FROM applications)
    JOIN levels ON level_name = skill.proficiency_level
    WHERE email IS NOT NULL AND skill_key IN ('LEDGER PLANNING', 'FREIGHT PLANNING')
    GROUP BY ALL
)
SELECT email_key, arg_min(level_name, level) AS weakest_level,
       (SELECT max(intake_id) FROM applications WHERE upper(email) = email_key) AS latest_intake_id
FROM best JOIN levels USING (level)
GROUP BY email_key
HAVING count(*) = 2
