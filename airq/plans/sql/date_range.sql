-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- First and last day.
SELECT min(date) AS first_date, max(date) AS last_date FROM clean_measurements
