-- needs: readings_conformed
-- Readings that pass the v1 row rules: the allow-list sees the raw text; no date window.
SELECT * FROM readings_conformed
WHERE date IS NOT NULL AND value IS NOT NULL
  AND parameter_raw IN ('pm25', 'pm10', 'no2', 'o3')
  AND value >= 0
  AND value <= CASE parameter WHEN 'pm25' THEN 1000 WHEN 'pm10' THEN 2000 WHEN 'no2' THEN 2000 ELSE 500 END
