-- needs: profiles_conformed
-- Pollutants clipped at their 99.5th percentile over all rows.
SELECT location_id, station_name, city, country_code, country_name, latitude, longitude,
       CASE WHEN no2 > (SELECT quantile_cont(no2, 0.995) FROM profiles_conformed) THEN (SELECT quantile_cont(no2, 0.995) FROM profiles_conformed) ELSE no2 END AS no2,
       CASE WHEN o3 > (SELECT quantile_cont(o3, 0.995) FROM profiles_conformed) THEN (SELECT quantile_cont(o3, 0.995) FROM profiles_conformed) ELSE o3 END AS o3,
       CASE WHEN pm10 > (SELECT quantile_cont(pm10, 0.995) FROM profiles_conformed) THEN (SELECT quantile_cont(pm10, 0.995) FROM profiles_conformed) ELSE pm10 END AS pm10,
       CASE WHEN pm25 > (SELECT quantile_cont(pm25, 0.995) FROM profiles_conformed) THEN (SELECT quantile_cont(pm25, 0.995) FROM profiles_conformed) ELSE pm25 END AS pm25
FROM profiles_conformed
