-- The outcome of each request for a new station.
WITH requests AS (
    SELECT DISTINCT request_id, station.* FROM app_requests WHERE kind = 'station'
),
checked AS (
    SELECT request_id, station_name, coalesce(station_status, 'Active') AS station_status,
           CASE WHEN NOT EXISTS (FROM outlets o WHERE lower(o.region_name) = lower(r.region_name))
                    THEN 'unknown_region'
                WHEN EXISTS (FROM outlets o WHERE lower(o.station_name) = lower(r.station_name))
                    THEN 'exists'
                WHEN station_name IS NULL OR address IS NULL OR city IS NULL
                  OR opened_date IS NULL OR opened_date < DATE '2000-01-01'
                  OR r.station_status NOT IN ('Active', 'Inactive', 'Under Maintenance')
                  OR NOT starts_with(phone, '+') THEN 'invalid'
           END AS refusal
    FROM requests r
),
judged AS (
    SELECT * EXCLUDE (refusal),
           coalesce(refusal, if(row_number() OVER w = 1, 'inserted', 'duplicate')) AS outcome
    FROM checked
    WINDOW w AS (PARTITION BY refusal, lower(station_name) ORDER BY request_id)
)
SELECT *,
       CASE WHEN outcome = 'inserted' THEN
           (SELECT coalesce(max(outlet_id), 0) FROM outlets)
           + row_number() OVER (PARTITION BY outcome ORDER BY request_id)
       END AS station_id
FROM judged
