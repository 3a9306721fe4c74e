-- needs: clean_stations
-- Raw readings of stations that survived station cleaning.
SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude, parameter, value, unit, loaded_at FROM measurements_daily WHERE location_id IN (SELECT location_id FROM clean_stations)
