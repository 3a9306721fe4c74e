-- needs: latest_pages
-- One row per element of the results array of each usable page, with its 0-based position.
SELECT request_id, endpoint, entity_id, monitor, page, pos, json_extract(body, '$.results[' || pos || ']') AS r
FROM (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS pos FROM latest_pages
)
