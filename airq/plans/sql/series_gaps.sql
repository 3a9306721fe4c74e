-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Missing days, gaps and longest gap per station and pollutant.
SELECT location_id, parameter, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       max(date) - min(date) + 1 - count(*) AS missing_days, count(*) FILTER (WHERE gap > 0) AS gaps,
       CAST(max(gap) AS INTEGER) AS longest_gap
FROM (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY location_id, parameter ORDER BY date) - 1, 0) AS gap
  FROM (SELECT DISTINCT location_id, parameter, date FROM clean_measurements)
) GROUP BY location_id, parameter
