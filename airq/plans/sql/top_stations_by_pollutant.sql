-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- The five stations with the highest mean per country and pollutant.
SELECT country_code, parameter, rank, location_id, mean, rows FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_code, parameter ORDER BY mean DESC, location_id) AS INTEGER) AS rank
  FROM (SELECT country_code, parameter, location_id, avg(value) AS mean, count(*) AS rows
        FROM clean_measurements GROUP BY ALL)
) WHERE rank <= 5
