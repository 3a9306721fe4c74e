-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Change from the same month a year before, over the stations with readings in both.
WITH levels AS (
  SELECT country_code, location_id, parameter, year, month, avg(value) AS level FROM clean_measurements GROUP BY ALL
)
SELECT a.country_code, a.parameter, a.year, a.month, count(*) AS stations, avg(b.level) AS mean_before, avg(a.level) AS mean_after,
       100 * (avg(a.level) - avg(b.level)) / nullif(avg(b.level), 0) AS pct_change
FROM levels a JOIN levels b
  ON a.country_code IS NOT DISTINCT FROM b.country_code AND a.location_id = b.location_id AND a.parameter = b.parameter
  AND a.month = b.month AND a.year = b.year + 1
GROUP BY a.country_code, a.parameter, a.year, a.month
