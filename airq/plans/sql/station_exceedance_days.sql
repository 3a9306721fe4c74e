-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Days measured, days above the limit and share of rows above, per station, pollutant and year.
SELECT location_id, parameter, year, count(DISTINCT date) AS days,
       count(DISTINCT CASE WHEN above_who = 1 THEN date END) AS days_above, count(*) AS rows,
       100.0 * sum(above_who) / count(*) AS pct_rows_above
FROM clean_measurements GROUP BY location_id, parameter, year
