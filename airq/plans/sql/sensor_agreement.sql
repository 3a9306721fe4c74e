-- needs: ppm_readings_converted
-- Two sensors for one pollutant at one station, compared over the days both measured.
WITH days AS (
  SELECT location_id, parameter, date, sensor_id, avg(DISTINCT value) AS value
  FROM ppm_readings_converted
  WHERE date IS NOT NULL AND value >= 0
    AND value <= CASE parameter WHEN 'pm25' THEN 1000 WHEN 'pm10' THEN 2000 WHEN 'no2' THEN 2000 WHEN 'o3' THEN 500 END
  GROUP BY ALL
)
SELECT a.location_id, a.parameter, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS days,
       avg(a.value) AS mean_a, avg(b.value) AS mean_b, avg(abs(a.value - b.value)) AS mean_abs_difference
FROM days a JOIN days b
  ON a.location_id IS NOT DISTINCT FROM b.location_id AND a.parameter = b.parameter AND a.date = b.date AND a.sensor_id < b.sensor_id
GROUP BY ALL
