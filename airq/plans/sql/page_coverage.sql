-- needs: latest_pages
-- Per paged request: pages landed and failed, rows seen, declared count from page 1, completeness.
WITH per_page AS (
  SELECT request_id, page, arg_max(endpoint, fetched_at) AS endpoint, arg_max(entity_id, fetched_at) AS entity_id,
         max(fetched_at) AS last_fetch,
         bool_or(coalesce(status = 200 AND body IS NOT NULL AND json_valid(body), false)) AS any_usable
  FROM api_responses WHERE endpoint IN ('locations', 'days') GROUP BY request_id, page
), pages AS (
  SELECT p.*, l.body,
         json_extract(l.body, '$.meta.found') AS found_json,
         json_extract_string(l.body, '$.meta.found') AS found_text
  FROM per_page p LEFT JOIN latest_pages l USING (request_id, page)
), parsed AS (
  SELECT *,
         CASE WHEN any_usable THEN coalesce(json_array_length(body, '$.results'), 0) END AS rows,
         CASE WHEN any_usable AND page = 1 THEN
           CASE WHEN found_json IS NULL THEN 0
                ELSE coalesce(TRY_CAST(trim(replace(replace(
                       CASE WHEN endpoint = 'days' THEN replace(found_text, '+', '') ELSE found_text END,
                       '>', ''), '<', '')) AS BIGINT),
                     CASE WHEN endpoint = 'days' THEN 9999999 ELSE 9999 END) END END AS found,
         CASE WHEN any_usable AND page = 1 THEN coalesce(contains(found_text, '>') OR contains(found_text, '+'), false) END AS bound
  FROM pages
), per_request AS (
  SELECT request_id, arg_max(endpoint, last_fetch) AS endpoint, arg_max(entity_id, last_fetch) AS entity_id,
         count(*) AS pages, count(*) FILTER (WHERE NOT any_usable) AS failed_pages,
         CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows_seen, max(found) AS declared, bool_or(bound) AS lower_bound
  FROM parsed GROUP BY request_id
)
SELECT *, coalesce(failed_pages = 0 AND rows_seen >= declared AND NOT lower_bound, false) AS complete FROM per_request
