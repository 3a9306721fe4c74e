-- Stations with readings but no listing.
SELECT location_id, min(country_code) AS country_code, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM measurements_daily WHERE location_id NOT IN (SELECT location_id FROM stations) GROUP BY location_id
