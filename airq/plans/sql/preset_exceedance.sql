-- needs: ppm_readings_converted
-- Monthly levels and share above the WHO limit in the countries of the three-country preset.
WITH kept AS (
  SELECT r.* REPLACE (c.country_name AS country_name)
  FROM ppm_readings_converted r
  JOIN (SELECT country_code, min(country_name) AS country_name FROM country_config WHERE csv_preset GROUP BY country_code) c USING (country_code)
  WHERE date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31' AND value >= 0
    AND value <= CASE parameter WHEN 'pm25' THEN 1000 WHEN 'pm10' THEN 2000 WHEN 'no2' THEN 2000 WHEN 'o3' THEN 500 END
), quartiles AS (
  SELECT location_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM kept GROUP BY ALL
)
SELECT country_code, country_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, parameter,
       avg(value) AS mean, median(value) AS median, count(*) AS count, 100.0 * sum(above_who) / count(*) AS pct_above_who
FROM kept JOIN quartiles USING (location_id, parameter)
WHERE value BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
GROUP BY ALL
