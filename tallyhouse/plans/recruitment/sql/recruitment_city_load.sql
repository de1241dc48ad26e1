-- Each mentioned city with its country, numbered by first mention.
WITH mentions AS (
    SELECT *, upper(country) AS country_key, upper(city) AS city_key
    FROM (
        SELECT [intake_id, 1] AS turn, preferred_country AS country, preferred_city AS city
        FROM applications
        UNION
        SELECT [intake_id, 2], job.country_name, job.city_name FROM applications
    )
    WHERE country IS NOT NULL AND city IS NOT NULL
),
countries AS (
    SELECT country_key, first(country ORDER BY turn) AS country_name,
           row_number() OVER (ORDER BY min(turn)) AS country_id
    FROM mentions
    GROUP BY country_key
)
SELECT country_key, city_key, country_name, first(city ORDER BY turn) AS city_name,
       count(*) AS mention_count, country_id, row_number() OVER (ORDER BY min(turn)) AS city_id
FROM mentions JOIN countries USING (country_key)
GROUP BY country_key, city_key, country_name, country_id
