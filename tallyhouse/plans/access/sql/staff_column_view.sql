-- The staff as the reporting audience sees them.
SELECT staff_id, first_name, last_name, email, outlet_id, is_active, username, last_update
FROM staff
