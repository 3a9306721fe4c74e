-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Monthly country statistics with the share of readings above the WHO limit.
SELECT country_code, country_name, year, month, season, parameter,
       avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
       max(value) AS max, count(*) AS count, 100.0 * sum(above_who) / count(*) AS pct_above_who
FROM clean_measurements
GROUP BY country_code, country_name, year, month, season, parameter
