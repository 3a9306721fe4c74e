-- needs: profiles_conformed
-- Missing pollutants filled with the pollutant's median over all rows.
SELECT location_id, station_name, city, country_code, country_name, latitude, longitude,
       coalesce(no2, (SELECT quantile_cont(no2, 0.5) FROM profiles_conformed)) AS no2,
       coalesce(o3, (SELECT quantile_cont(o3, 0.5) FROM profiles_conformed)) AS o3,
       coalesce(pm10, (SELECT quantile_cont(pm10, 0.5) FROM profiles_conformed)) AS pm10,
       coalesce(pm25, (SELECT quantile_cont(pm25, 0.5) FROM profiles_conformed)) AS pm25
FROM profiles_conformed
