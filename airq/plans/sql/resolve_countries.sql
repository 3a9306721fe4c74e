-- needs: latest_pages, page_results
-- API id of each configured code: the id of its first countries result.
WITH c AS (
  SELECT request_id, page, pos, TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
         json_extract_string(r, '$.code') AS code
  FROM page_results WHERE endpoint = 'countries'
), first AS (SELECT code, arg_min(id, (request_id, page, pos)) AS api_id FROM c GROUP BY code)
SELECT country_code, country_name, api_id, coalesce(api_id IS NOT NULL AND api_id <> 0, false) AS resolved
FROM country_config LEFT JOIN first ON first.code = country_config.country_code
