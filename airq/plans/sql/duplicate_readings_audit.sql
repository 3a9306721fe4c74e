-- needs: readings_conformed
-- Station-pollutant-days with several readings: repeats versus differing values.
SELECT location_id, parameter, date, sum(copies) AS rows, count(DISTINCT value) AS distinct_values,
       sum(copies) - count(*) AS exact_repeats, max(value) - min(value) AS spread
FROM (SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude, parameter, value, unit, loaded_at,
             count(*) AS copies
      FROM readings_conformed WHERE date IS NOT NULL GROUP BY ALL)
GROUP BY location_id, parameter, date HAVING sum(copies) > 1
