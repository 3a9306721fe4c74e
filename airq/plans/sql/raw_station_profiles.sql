-- Mean per station key and pollutant from uncleaned readings, kept when most pollutants are present.
WITH means AS (
  SELECT location_id, station_name, city, country_code, country_name, latitude, longitude,
         avg(value) FILTER (WHERE parameter = 'no2') AS no2, avg(value) FILTER (WHERE parameter = 'o3') AS o3,
         avg(value) FILTER (WHERE parameter = 'pm10') AS pm10, avg(value) FILTER (WHERE parameter = 'pm25') AS pm25
  FROM measurements_daily
  WHERE value >= 0 AND NOT (CAST(value AS VARCHAR) = 'nan') AND parameter IN ('no2', 'o3', 'pm10', 'pm25')
    AND location_id IS NOT NULL AND station_name IS NOT NULL AND city IS NOT NULL AND country_code IS NOT NULL
    AND country_name IS NOT NULL AND latitude IS NOT NULL AND NOT (CAST(latitude AS VARCHAR) = 'nan')
    AND longitude IS NOT NULL AND NOT (CAST(longitude AS VARCHAR) = 'nan')
  GROUP BY ALL
), n AS (
  SELECT max((no2 IS NOT NULL)::INT) + max((o3 IS NOT NULL)::INT) + max((pm10 IS NOT NULL)::INT)
         + max((pm25 IS NOT NULL)::INT) AS n FROM means
)
SELECT means.* FROM means, n
WHERE (no2 IS NOT NULL)::INT + (o3 IS NOT NULL)::INT + (pm10 IS NOT NULL)::INT + (pm25 IS NOT NULL)::INT >= n // 2 + 1
