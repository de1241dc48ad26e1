-- The first valid entry per candidate, service and status.
SELECT upper(email) AS email_key, upper(service.service_name) AS service_key,
       coalesce(service.status, 'assigned') AS status, intake_id, service.active_from,
       service.active_to
FROM applications, unnest(services) WITH ORDINALITY AS s(service, place)
WHERE email IS NOT NULL AND service.service_name IS NOT NULL AND service.active_from IS NOT NULL
  AND status IN ('assigned', 'in_progress', 'completed', 'cancelled')
  AND (service.active_to IS NULL OR service.active_to >= service.active_from)
QUALIFY row_number() OVER (
    PARTITION BY email_key, service_key, status
    ORDER BY intake_id, place) = 1
