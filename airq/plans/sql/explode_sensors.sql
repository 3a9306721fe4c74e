-- needs: latest_pages, page_results, location_results, resolve_countries, europe_ranked_stations
-- Wanted sensors of the European download's stations.
SELECT location_id, sensor_id, parameter_id, parameter, unit FROM (
  SELECT location_id,
         TRY_CAST(json_extract_string(sensors, '$[' || i || '].id') AS BIGINT) AS sensor_id,
         TRY_CAST(json_extract_string(sensors, '$[' || i || '].parameter.id') AS INTEGER) AS parameter_id,
         json_extract_string(sensors, '$[' || i || '].parameter.name') AS parameter,
         coalesce(json_extract_string(sensors, '$[' || i || '].parameter.units'), 'µg/m³') AS unit
  FROM (SELECT *, unnest(range(CAST(json_array_length(sensors) AS BIGINT))) AS i FROM europe_ranked_stations)
) WHERE parameter_id IN (1, 2, 3, 5)
