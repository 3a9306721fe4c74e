-- needs: clean_stations, profiles_conformed
-- Stored profiles of valid stations with at least two pollutants.
SELECT * FROM profiles_conformed
WHERE location_id IN (SELECT location_id FROM clean_stations)
  AND (no2 IS NOT NULL)::INT + (o3 IS NOT NULL)::INT + (pm10 IS NOT NULL)::INT + (pm25 IS NOT NULL)::INT >= 2
