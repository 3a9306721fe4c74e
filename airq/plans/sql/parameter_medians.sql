-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Exact overall median per pollutant.
SELECT parameter, quantile_cont(value, 0.5) AS median FROM clean_measurements GROUP BY parameter
