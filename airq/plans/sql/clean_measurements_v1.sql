-- needs: clean_stations, readings_conformed, readings_passing_row_rules_v1
-- Readings cleaned by the v1 rules, with calendar columns and season.
SELECT r.date, r.location_id, r.station_name, r.city, r.country_code, r.country_name, r.latitude, r.longitude,
       r.parameter, r.value, r.unit,
       CAST(year(r.date) AS INTEGER) AS year, CAST(month(r.date) AS INTEGER) AS month,
       CASE WHEN month(r.date) IN (12, 1, 2) THEN 'Zima' WHEN month(r.date) IN (3, 4, 5) THEN 'Wiosna'
            WHEN month(r.date) IN (6, 7, 8) THEN 'Lato' ELSE 'Jesień' END AS season
FROM readings_passing_row_rules_v1 r
JOIN (SELECT location_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM readings_passing_row_rules_v1 GROUP BY ALL) f USING (location_id, parameter)
WHERE r.value BETWEEN f.q1 - 3 * (f.q3 - f.q1) AND f.q3 + 3 * (f.q3 - f.q1)
  AND r.location_id IN (SELECT location_id FROM clean_stations)
