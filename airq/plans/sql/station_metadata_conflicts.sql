-- Stations listed more than once and how their listings differ.
WITH s AS (
  SELECT location_id, station_name, city, ingest_seq,
         CASE WHEN CAST(latitude AS VARCHAR) = 'nan' THEN NULL ELSE latitude END AS latitude,
         CASE WHEN CAST(longitude AS VARCHAR) = 'nan' THEN NULL ELSE longitude END AS longitude
  FROM stations
), firsts AS (
  SELECT location_id, arg_min(latitude, ingest_seq) AS lat, arg_min(longitude, ingest_seq) AS lon
  FROM s WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY location_id
)
SELECT s.location_id, count(*) AS listings,
       count(DISTINCT station_name) + max((station_name IS NULL)::INT) AS names,
       count(DISTINCT city) + max((city IS NULL)::INT) AS cities,
       count(DISTINCT (latitude, longitude)) AS coordinates,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       any_value(f.lat BETWEEN 34 AND 72 AND f.lon BETWEEN -25 AND 45) AS first_in_box
FROM s LEFT JOIN firsts f USING (location_id)
GROUP BY s.location_id HAVING count(*) >= 2
