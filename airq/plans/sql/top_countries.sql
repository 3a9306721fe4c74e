-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- The ten countries with the most clean readings.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, country_name) AS INTEGER) AS rank, country_name, rows
FROM (SELECT country_name, count(*) AS rows FROM clean_measurements GROUP BY country_name)
QUALIFY rank <= 10
