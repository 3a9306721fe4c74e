-- needs: clean_stations, profiles_conformed, profiles_kept
-- Kept profiles with medians filled in.
SELECT location_id, station_name, city, country_code, country_name, latitude, longitude,
       coalesce(no2, (SELECT quantile_cont(no2, 0.5) FROM profiles_kept)) AS no2,
       coalesce(o3, (SELECT quantile_cont(o3, 0.5) FROM profiles_kept)) AS o3,
       coalesce(pm10, (SELECT quantile_cont(pm10, 0.5) FROM profiles_kept)) AS pm10,
       coalesce(pm25, (SELECT quantile_cont(pm25, 0.5) FROM profiles_kept)) AS pm25
FROM profiles_kept
