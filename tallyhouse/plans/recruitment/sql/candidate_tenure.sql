-- Days in work per candidate up to 1 January 2026, found by listing every single day.
WITH days AS (
    SELECT DISTINCT upper(email) AS email_key,
           unnest(generate_series(
               spell.start_date, least(spell.end_date, DATE '2026-01-01'), INTERVAL 1 DAY))::DATE
               AS day
    FROM applications, unnest(experience) AS e(spell)
    WHERE email IS NOT NULL
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY email_key ORDER BY day) AS step FROM days
)
SELECT email_key, min(day) AS first_day, max(day) AS last_day, count(*) AS days_worked,
       coalesce(max(step) - 1, 0) AS longest_break_days
FROM steps
GROUP BY email_key
