-- needs: latest_pages, page_coverage
-- Pages without a usable attempt, and requests short of their declared rows.
SELECT request_id, arg_max(endpoint, fetched_at) AS endpoint, arg_max(entity_id, fetched_at) AS entity_id, page,
       'failed' AS reason, count(*) AS attempts, arg_max(status, fetched_at) AS last_status
FROM api_responses
GROUP BY request_id, page
HAVING NOT bool_or(coalesce(status = 200 AND body IS NOT NULL AND json_valid(body), false))
UNION ALL
SELECT c.request_id, c.endpoint, c.entity_id, CAST(NULL AS INTEGER), 'short',
       (SELECT count(*) FROM api_responses a WHERE a.request_id = c.request_id), CAST(NULL AS INTEGER)
FROM page_coverage c WHERE c.failed_pages = 0 AND NOT c.complete
