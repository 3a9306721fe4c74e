-- needs: latest_pages, page_results
-- Day values of the usable days pages; the date is the first 10 characters of the UTC start.
SELECT entity_id AS sensor_id, page, CAST(pos AS INTEGER) AS pos,
       json_extract_string(r, '$.period.datetimeFrom.utc') AS utc,
       TRY_CAST(left(json_extract_string(r, '$.period.datetimeFrom.utc'), 10) AS DATE) AS date,
       TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value
FROM page_results WHERE endpoint = 'days'
