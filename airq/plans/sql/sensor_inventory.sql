-- needs: latest_pages, page_results, location_results
-- Listed sensors per country, monitor flag, parameter and unit; each station at its first listing.
WITH first AS (
  SELECT location_id, arg_min({'cc': result_country_code, 'm': monitor, 's': sensors}, (request_id, page, pos)) AS f
  FROM location_results GROUP BY location_id
), s AS (
  SELECT location_id, f.cc AS country_code, f.m AS monitor, f.s AS sensors,
         unnest(range(CAST(coalesce(json_array_length(f.s), 0) AS BIGINT))) AS i
  FROM first
)
SELECT country_code, monitor,
       TRY_CAST(json_extract_string(sensors, '$[' || i || '].parameter.id') AS INTEGER) AS parameter_id,
       json_extract_string(sensors, '$[' || i || '].parameter.name') AS parameter_name,
       json_extract_string(sensors, '$[' || i || '].parameter.units') AS units,
       count(DISTINCT location_id) AS stations,
       count(DISTINCT TRY_CAST(json_extract_string(sensors, '$[' || i || '].id') AS BIGINT)) AS sensors
FROM s GROUP BY ALL
