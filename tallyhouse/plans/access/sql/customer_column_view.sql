-- The customers as customer service sees them.
SELECT customer_id, first_name, last_name, email FROM patrons
