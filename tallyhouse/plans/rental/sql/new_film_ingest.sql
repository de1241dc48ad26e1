-- The outcome of each film that is requested by title alone.
WITH requests AS (
    SELECT DISTINCT request_id, trim(film.title, ' ') AS title,
           coalesce(film.release_year, year(received_at AT TIME ZONE 'UTC')) AS release_year,
           coalesce(trim(film.language_name, ' '), 'Klingon') AS language_name
    FROM app_requests
    WHERE kind = 'new_film'
),
checked AS (
    SELECT *,
           CASE WHEN coalesce(title, '') = '' THEN 'blank_title'
                WHEN release_year NOT BETWEEN 1901 AND 2155 THEN 'invalid_year'
                WHEN upper(title) IN (SELECT upper(title) FROM films) THEN 'duplicate_title'
           END AS refusal
    FROM requests
),
judged AS (
    SELECT *,
           coalesce(refusal, if(row_number() OVER w = 1, 'accepted', 'duplicate_title')) AS outcome
    FROM checked
    WINDOW w AS (PARTITION BY refusal, upper(title) ORDER BY request_id)
),
added AS (
    SELECT request_id, title, release_year, language_name,
           (SELECT coalesce(max(film_id), 0) FROM films)
           + row_number() OVER (ORDER BY request_id) AS film_id,
           3 AS rental_duration, 4.99 AS rental_rate, 19.99 AS replacement_cost,
           row_number() OVER (PARTITION BY upper(language_name) ORDER BY request_id) = 1
           AND upper(language_name) NOT IN (SELECT upper(trim(language_name, ' ')) FROM films)
               AS creates_language
    FROM judged
    WHERE outcome = 'accepted'
)
SELECT request_id, outcome, added.* EXCLUDE (request_id)
FROM judged LEFT JOIN added USING (request_id)
