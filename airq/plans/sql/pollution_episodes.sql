-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Maximal runs of consecutive exceedance days per station and pollutant.
SELECT location_id, parameter, min(date) AS start_date, max(date) AS end_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS days, max(day_max) AS max_value, sum(day_sum) / sum(day_rows) AS mean_value
FROM (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id, parameter ORDER BY date) AS INTEGER) AS run
  FROM (SELECT location_id, parameter, date, max(value) AS day_max, sum(value) AS day_sum, count(*) AS day_rows
        FROM clean_measurements WHERE above_who = 1 GROUP BY ALL)
) GROUP BY location_id, parameter, run
