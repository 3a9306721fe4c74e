-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- n, mean, sample deviation, min and max per station and pollutant.
SELECT location_id, parameter, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max
FROM clean_measurements GROUP BY location_id, parameter
