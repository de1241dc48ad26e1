-- Each customer with the smallest id that a chain of shared contacts leads to.
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(email) AS contact
    FROM patrons WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || phone FROM patrons WHERE trim(phone, ' ') <> ''
),
hubs AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts
),
links(source, target) AS (
    SELECT customer_id, hub FROM hubs UNION SELECT hub, customer_id FROM hubs
),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id
    FROM patrons ANTI JOIN links ON source = customer_id AND target < source
    UNION
    SELECT target, origin FROM reached JOIN links ON source = customer_id WHERE origin < target
)
SELECT customer_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
