-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Per country, year and pollutant: stations, rows, mean, median, share above the WHO limit.
SELECT country_code, year, parameter, count(DISTINCT location_id) AS stations, count(*) AS rows,
       avg(value) AS mean, quantile_cont(value, 0.5) AS median, 100.0 * sum(above_who) / count(*) AS pct_above_who
FROM clean_measurements GROUP BY country_code, year, parameter
