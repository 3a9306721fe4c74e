-- Stations with both coordinates, first listing per id, inside the European box.
SELECT location_id, station_name, city, country_code, country_name, latitude, longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY ingest_seq) AS rn
  FROM stations
  WHERE latitude IS NOT NULL AND NOT (CAST(latitude AS VARCHAR) = 'nan') AND longitude IS NOT NULL AND NOT (CAST(longitude AS VARCHAR) = 'nan')
) t
WHERE rn = 1 AND latitude BETWEEN 34 AND 72 AND longitude BETWEEN -25 AND 45
