-- needs: latest_pages, page_results
-- Station results of the usable locations pages with their sensor list and wanted-sensor flag.
SELECT request_id, page, pos, entity_id, monitor,
       TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS location_id,
       json_extract_string(r, '$.name') AS station_name,
       json_extract_string(r, '$.locality') AS city,
       TRY_CAST(json_extract_string(r, '$.coordinates.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(r, '$.coordinates.longitude') AS DOUBLE) AS longitude,
       json_extract_string(r, '$.country.code') AS result_country_code,
       coalesce(json_extract(r, '$.sensors'), '[]') AS sensors
FROM page_results WHERE endpoint = 'locations'
