-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements, pollution_episodes
-- The ten longest episodes per pollutant with station name and country.
SELECT parameter, rank, location_id, s.country_code, s.station_name, start_date, end_date, days, max_value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY parameter ORDER BY days DESC, max_value DESC, location_id, start_date) AS INTEGER) AS rank
  FROM pollution_episodes
) e LEFT JOIN clean_stations s USING (location_id) WHERE rank <= 10
