-- needs: readings_conformed
-- Values inside their series' fences, over all rows with a value.
SELECT r.date, r.location_id, r.station_name, r.city, r.country_code, r.country_name, r.latitude, r.longitude, r.parameter, r.value, r.unit
FROM readings_conformed r
JOIN (SELECT location_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM readings_conformed WHERE value IS NOT NULL GROUP BY ALL) f USING (location_id, parameter)
WHERE r.value BETWEEN f.q1 - 3 * (f.q3 - f.q1) AND f.q3 + 3 * (f.q3 - f.q1)
