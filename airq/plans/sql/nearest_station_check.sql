-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Each series beside that of the nearest other station with the same pollutant, from the distances of all pairs.
WITH days AS (
  SELECT location_id, parameter, date, avg(DISTINCT value) AS value FROM clean_measurements GROUP BY ALL
), points AS (
  SELECT DISTINCT location_id, parameter, radians(s.latitude) AS lat, radians(s.longitude) AS lon
  FROM days JOIN clean_stations s USING (location_id)
), pairs AS (
  SELECT a.location_id, a.parameter, b.location_id AS neighbour_id,
         2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM points a JOIN points b ON a.parameter = b.parameter AND a.location_id <> b.location_id
), nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY location_id, parameter ORDER BY distance_km, neighbour_id) = 1
)
SELECT p.location_id, p.parameter, p.neighbour_id, p.distance_km, count(b.value) AS days,
       avg(a.value) FILTER (b.value IS NOT NULL) AS mean_own, avg(b.value) AS mean_neighbour
FROM nearest p JOIN days a USING (location_id, parameter)
LEFT JOIN days b ON b.location_id = p.neighbour_id AND b.parameter = p.parameter AND b.date = a.date
GROUP BY ALL
