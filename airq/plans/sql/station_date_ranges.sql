-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- First and last clean day, days, pollutants and rows per station.
SELECT location_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days,
       count(DISTINCT parameter) AS parameters, count(*) AS rows
FROM clean_measurements GROUP BY location_id
