-- The accounts with a weak or shared password hash.
WITH accounts AS (
    SELECT *, regexp_full_match(password_hash, '[0-9a-fA-F]{40}') AS is_weak_form
    FROM staff
    WHERE password_hash IS NOT NULL
)
SELECT staff_id, username, is_weak_form, count(*) OVER w AS shared_by,
       min(staff_id) OVER w AS first_staff_id
FROM accounts
WINDOW w AS (PARTITION BY if(is_weak_form, lower(password_hash), password_hash))
QUALIFY is_weak_form OR shared_by > 1
