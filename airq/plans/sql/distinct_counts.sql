-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Distinct countries and stations.
SELECT count(DISTINCT country_code) AS countries, count(DISTINCT location_id) AS stations FROM clean_measurements
