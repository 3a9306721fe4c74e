-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Per country, season and pollutant: rows, mean and median over all years.
SELECT country_code, season, parameter, count(*) AS rows, avg(value) AS mean, quantile_cont(value, 0.5) AS median
FROM clean_measurements GROUP BY country_code, season, parameter
