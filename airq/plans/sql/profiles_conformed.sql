-- Stored simple profiles with NaN as NULL.
SELECT location_id, station_name, city, country_code, country_name,
       CASE WHEN (CAST(latitude AS VARCHAR) = 'nan') THEN NULL ELSE latitude END AS latitude,
       CASE WHEN (CAST(longitude AS VARCHAR) = 'nan') THEN NULL ELSE longitude END AS longitude,
       CASE WHEN (CAST(no2 AS VARCHAR) = 'nan') THEN NULL ELSE no2 END AS no2, CASE WHEN (CAST(o3 AS VARCHAR) = 'nan') THEN NULL ELSE o3 END AS o3,
       CASE WHEN (CAST(pm10 AS VARCHAR) = 'nan') THEN NULL ELSE pm10 END AS pm10, CASE WHEN (CAST(pm25 AS VARCHAR) = 'nan') THEN NULL ELSE pm25 END AS pm25
FROM station_profiles
