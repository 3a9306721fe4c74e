-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Daily national mean and maximum per pollutant.
SELECT country_code, date, parameter, count(DISTINCT location_id) AS stations, count(*) AS rows,
       avg(value) AS mean, max(value) AS max
FROM clean_measurements GROUP BY country_code, date, parameter
