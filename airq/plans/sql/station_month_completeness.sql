-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Share of calendar days with data per station, pollutant and month.
SELECT location_id, parameter, year, month, count(DISTINCT date) AS days_with_data,
       CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days_in_month,
       count(DISTINCT date) / day(last_day(make_date(year, month, 1))) AS completeness
FROM clean_measurements GROUP BY location_id, parameter, year, month
