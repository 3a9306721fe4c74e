-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Areas of stations above the limit on one day, by following links of at most 100 km from every station.
WITH RECURSIVE above AS (
  SELECT parameter, date, location_id, s.country_code, s.latitude, s.longitude, max(value) AS value
  FROM clean_measurements m JOIN clean_stations s USING (location_id) WHERE above_who = 1 GROUP BY ALL
), links AS (
  SELECT a.parameter, a.date, a.location_id AS a, b.location_id AS b
  FROM above a JOIN above b ON a.parameter = b.parameter AND a.date = b.date
  WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100
), reached AS (
  SELECT parameter, date, a AS start, b AS location_id FROM links
  UNION
  SELECT r.parameter, r.date, r.start, l.b FROM reached r JOIN links l ON l.parameter = r.parameter AND l.date = r.date AND l.a = r.location_id
), member AS (
  SELECT parameter, date, location_id, min(start) AS area_id FROM reached GROUP BY ALL
)
SELECT parameter, date, area_id, count(*) AS stations, count(DISTINCT country_code) AS countries, min(latitude) AS south, max(latitude) AS north,
       min(longitude) AS west, max(longitude) AS east, max(value) AS max_value
FROM member JOIN above USING (parameter, date, location_id) GROUP BY parameter, date, area_id
