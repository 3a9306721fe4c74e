-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Station-days measured and above the WHO limit per country, month and pollutant.
SELECT country_code, year, month, parameter, count(*) AS station_days, CAST(sum(above) AS BIGINT) AS station_days_above,
       count(DISTINCT location_id) AS stations, 100.0 * sum(above) / count(*) AS pct_days_above
FROM (SELECT country_code, year, month, parameter, location_id, date, max(above_who) AS above
      FROM clean_measurements GROUP BY ALL)
GROUP BY country_code, year, month, parameter
