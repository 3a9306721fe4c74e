-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Annual mean per station and pollutant.
SELECT location_id, parameter, year, count(*) AS rows, count(DISTINCT date) AS days, avg(value) AS mean
FROM clean_measurements GROUP BY location_id, parameter, year
