-- needs: clean_stations, readings_conformed, readings_passing_row_rules_v1, clean_measurements_v1
-- Monthly country statistics over v1-cleaned readings.
SELECT country_code, country_name, year, month, season, parameter,
       avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, count(*) AS count
FROM clean_measurements_v1
GROUP BY country_code, country_name, year, month, season, parameter
