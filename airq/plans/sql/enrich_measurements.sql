-- needs: readings_conformed
-- Calendar parts, season and WHO flag on every dated reading.
SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude, parameter, value, unit,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Zima' WHEN month(date) IN (3, 4, 5) THEN 'Wiosna'
            WHEN month(date) IN (6, 7, 8) THEN 'Lato' ELSE 'Jesień' END AS season,
       CASE WHEN value > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 WHEN 'o3' THEN 100 END
            THEN 1 ELSE 0 END AS above_who
FROM readings_conformed WHERE date IS NOT NULL
