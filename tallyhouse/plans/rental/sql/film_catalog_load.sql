-- The outcome of each fully described film.
WITH requests AS (
    SELECT DISTINCT request_id, film.* FROM app_requests WHERE kind = 'catalog'
),
judged AS (
    SELECT request_id, title,
           CASE WHEN NOT EXISTS (
                    FROM films f WHERE lower(rtrim(f.language_name, ' ')) = lower(r.language_name))
                    THEN 'unknown_language'
                WHEN lower(title) IN (SELECT lower(title) FROM films) THEN 'exists'
                WHEN coalesce(trim(title, ' '), '') = '' OR rental_duration IS NULL
                  OR rental_rate IS NULL OR replacement_cost IS NULL
                  OR release_year NOT BETWEEN 1901 AND 2155
                  OR rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN 'invalid'
                ELSE 'inserted' END AS outcome
    FROM requests r
)
SELECT *,
       CASE WHEN outcome = 'inserted' THEN
           (SELECT coalesce(max(film_id), 0) FROM films)
           + row_number() OVER (PARTITION BY outcome ORDER BY request_id)
       END AS film_id
FROM judged
