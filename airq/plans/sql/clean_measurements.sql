-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences
-- Readings cleaned by the v2 rules, with calendar columns, season and WHO flag.
SELECT r.date, r.location_id, r.station_name, r.city, r.country_code, r.country_name, r.latitude, r.longitude,
       r.parameter, r.value, r.unit,
       CAST(year(r.date) AS INTEGER) AS year, CAST(month(r.date) AS INTEGER) AS month,
       CASE WHEN month(r.date) IN (12, 1, 2) THEN 'Zima' WHEN month(r.date) IN (3, 4, 5) THEN 'Wiosna'
            WHEN month(r.date) IN (6, 7, 8) THEN 'Lato' ELSE 'Jesień' END AS season,
       CASE WHEN r.value > CASE r.parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 ELSE 100 END
            THEN 1 ELSE 0 END AS above_who
FROM readings_passing_row_rules r
JOIN iqr_fences f USING (location_id, parameter)
WHERE r.value BETWEEN f.lower AND f.upper
  AND r.location_id IN (SELECT location_id FROM clean_stations)
