-- needs: readings_conformed
-- Raw readings with declared types, NaN as NULL.
SELECT date, location_id, station_name, city, country_code, country_name, latitude, longitude, parameter_raw AS parameter, value, unit FROM readings_conformed
