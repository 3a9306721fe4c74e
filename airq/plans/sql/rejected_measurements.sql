-- needs: clean_stations, readings_conformed, readings_passing_row_rules
-- Every reading the v2 cleaning drops, with the first rule it fails.
SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude,
       parameter_raw AS parameter, value, unit, reason
FROM (
  SELECT t.*, COALESCE(t.row_reason,
           CASE WHEN NOT (t.value BETWEEN f.q1 - 3 * (f.q3 - f.q1) AND f.q3 + 3 * (f.q3 - f.q1)) THEN 'iqr' END,
           CASE WHEN t.location_id NOT IN (SELECT location_id FROM clean_stations) THEN 'station' END) AS reason
  FROM (
    SELECT *, CASE WHEN date IS NULL OR value IS NULL THEN 'missing'
                   WHEN parameter NOT IN ('pm25', 'pm10', 'no2', 'o3') THEN 'parameter'
                   WHEN date NOT BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' THEN 'date_window'
                   WHEN value < 0 THEN 'negative'
                   WHEN value > CASE parameter WHEN 'pm25' THEN 1000 WHEN 'pm10' THEN 2000 WHEN 'no2' THEN 2000 ELSE 500 END
                     THEN 'physical_limit' END AS row_reason
    FROM readings_conformed
  ) t
  LEFT JOIN (SELECT location_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
             FROM readings_passing_row_rules GROUP BY ALL) f USING (location_id, parameter)
)
WHERE reason IS NOT NULL
