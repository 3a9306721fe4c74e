-- needs: readings_conformed
-- Readings that pass the v2 row rules (present, allowed name, date window, sign, physical limits).
SELECT * FROM readings_conformed
WHERE date IS NOT NULL AND value IS NOT NULL
  AND parameter IN ('pm25', 'pm10', 'no2', 'o3')
  AND date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
  AND value >= 0
  AND value <= CASE parameter WHEN 'pm25' THEN 1000 WHEN 'pm10' THEN 2000 WHEN 'no2' THEN 2000 ELSE 500 END
