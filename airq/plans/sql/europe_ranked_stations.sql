-- needs: latest_pages, page_results, location_results, resolve_countries
-- Qualifying official stations of the resolved European countries, first 50 per country in response order.
WITH wanted AS (
  SELECT r.country_code, r.country_name, r.api_id FROM resolve_countries r
  JOIN country_config c USING (country_code) WHERE c.europe AND r.resolved
), qualifying AS (
  SELECT w.country_code, w.country_name, l.*
  FROM location_results l JOIN wanted w ON l.entity_id = w.api_id
  WHERE l.monitor AND l.latitude IS NOT NULL AND l.latitude <> 0
    AND list_has_any(list_transform(json_extract_string(l.sensors, '$[*].parameter.id'), lambda x: TRY_CAST(x AS INTEGER)), [1, 2, 3, 5])
), first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, location_id ORDER BY request_id, page, pos) AS seen
    FROM qualifying
  ) WHERE seen = 1
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_code ORDER BY request_id, page, pos) AS INTEGER) AS rank FROM first
) WHERE rank <= 50
