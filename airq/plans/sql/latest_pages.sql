-- The latest usable attempt (status 200, parseable JSON) per request and page.
SELECT request_id, endpoint, entity_id, monitor, page, fetched_at, status, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC) AS rn
  FROM api_responses WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
) WHERE rn = 1
