-- Distinct listings of each station in the order in which they first appeared.
SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY first_seq) AS INTEGER) AS version, * EXCLUDE (location_id)
FROM (
  SELECT location_id, station_name, city,
         CASE WHEN CAST(latitude AS VARCHAR) = 'nan' THEN NULL ELSE latitude END AS latitude,
         CASE WHEN CAST(longitude AS VARCHAR) = 'nan' THEN NULL ELSE longitude END AS longitude,
         min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq, count(*) AS listings
  FROM stations GROUP BY ALL
)
