-- Each payer's monthly charges for placements and completed services.
WITH forms AS (
    SELECT *, upper(email) AS who, upper(company_name) AS company, upper(job_title) AS title,
           TIMESTAMPTZ '2000-01-01 00:00:00+00' AS placeholder
    FROM applications
),
candidates AS (
    SELECT who
    FROM forms
    WHERE length(email) <= 255 AND length(first_name) <= 100 AND length(last_name) <= 100
      AND (phone IS NULL OR length(phone) <= 30)
),
jobs AS (
    SELECT company, title
    FROM forms
    WHERE job.posted_at > placeholder
      AND job.employment_type IN ('full_time', 'part_time', 'contract', 'internship')
      AND job.work_mode IN ('on_site', 'remote', 'hybrid')
      AND (job.salary_min < 0 OR job.salary_max < job.salary_min) IS NOT TRUE
),
applied AS (
    SELECT who, company, title
    FROM forms SEMI JOIN candidates USING (who) SEMI JOIN jobs USING (company, title)
    WHERE applied_at > placeholder
),
entries AS (
    SELECT who, intake_id, place, e, upper(e.service_name) AS service
    FROM forms, unnest(services) WITH ORDINALITY AS t(e, place)
),
prices AS (
    SELECT service, arg_min(e.price, (intake_id, place)) AS price
    FROM entries
    WHERE e.price >= 0
    GROUP BY service
),
charges(payer_type, payer_key, charged_on, charge) AS (
    SELECT 'company', company, placement.start_date, placement.placement_fee
    FROM forms SEMI JOIN applied USING (who, company, title)
    WHERE placement.start_date > DATE '2000-01-01'
      AND (placement.end_date IS NULL OR placement.end_date > placement.start_date)
      AND placement.salary_agreed > 0 AND placement.placement_fee >= 0
    QUALIFY row_number() OVER (PARTITION BY who, company, title ORDER BY intake_id) = 1
    UNION ALL
    SELECT 'candidate', who, (coalesce(e.active_to, e.active_from) AT TIME ZONE 'UTC')::DATE, price
    FROM entries SEMI JOIN candidates USING (who) JOIN prices USING (service)
    WHERE e.status = 'completed' AND coalesce(e.active_to, e.active_from) >= e.active_from
    QUALIFY row_number() OVER (PARTITION BY who, service ORDER BY intake_id, place) = 1
)
SELECT payer_type, payer_key, strftime(charged_on, '%Y-%m') AS bill_month,
       count(*) AS charge_count, sum(charge) AS amount,
       sum(amount) OVER (PARTITION BY payer_type, payer_key ORDER BY bill_month) AS amount_to_date
FROM charges
GROUP BY payer_type, payer_key, bill_month
