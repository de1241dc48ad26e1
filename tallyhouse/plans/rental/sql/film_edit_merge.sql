-- The texts of the edited films after all their edits.
WITH patches AS (
    SELECT film_id, arg_max(title, edit_id) AS title, arg_max(description, edit_id) AS description,
           count(DISTINCT edit_id) AS edit_count
    FROM film_edits
    WHERE title IS NOT NULL OR description IS NOT NULL
    GROUP BY film_id
)
SELECT film_id, coalesce(patches.title, films.title) AS title,
       coalesce(patches.description, films.description) AS description, edit_count
FROM films JOIN patches USING (film_id)
