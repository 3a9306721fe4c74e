-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Rows per pollutant, ranked, with its WHO limit.
SELECT parameter, rows,
       CAST(CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 WHEN 'o3' THEN 100 END AS DOUBLE) AS who_limit,
       CAST(row_number() OVER (ORDER BY rows DESC, parameter) AS INTEGER) AS rank
FROM (SELECT parameter, count(*) AS rows FROM clean_measurements GROUP BY parameter)
