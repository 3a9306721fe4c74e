-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Sixteen-feature profiles from clean readings: thresholded at n // 2, imputed, capped, with station columns.
WITH feats AS (
  SELECT location_id,
         avg(value) FILTER (WHERE parameter = 'no2') AS mean_no2,
         avg(value) FILTER (WHERE parameter = 'o3') AS mean_o3,
         avg(value) FILTER (WHERE parameter = 'pm10') AS mean_pm10,
         avg(value) FILTER (WHERE parameter = 'pm25') AS mean_pm25,
         stddev_samp(value) FILTER (WHERE parameter = 'no2') AS std_no2,
         stddev_samp(value) FILTER (WHERE parameter = 'o3') AS std_o3,
         stddev_samp(value) FILTER (WHERE parameter = 'pm10') AS std_pm10,
         stddev_samp(value) FILTER (WHERE parameter = 'pm25') AS std_pm25,
         avg(value) FILTER (WHERE parameter = 'no2' AND month IN (12, 1, 2)) AS winter_no2,
         avg(value) FILTER (WHERE parameter = 'o3' AND month IN (12, 1, 2)) AS winter_o3,
         avg(value) FILTER (WHERE parameter = 'pm10' AND month IN (12, 1, 2)) AS winter_pm10,
         avg(value) FILTER (WHERE parameter = 'pm25' AND month IN (12, 1, 2)) AS winter_pm25,
         avg(value) FILTER (WHERE parameter = 'no2' AND month IN (6, 7, 8)) AS summer_no2,
         avg(value) FILTER (WHERE parameter = 'o3' AND month IN (6, 7, 8)) AS summer_o3,
         avg(value) FILTER (WHERE parameter = 'pm10' AND month IN (6, 7, 8)) AS summer_pm10,
         avg(value) FILTER (WHERE parameter = 'pm25' AND month IN (6, 7, 8)) AS summer_pm25
  FROM clean_measurements GROUP BY location_id
), kept AS (
  SELECT * FROM feats WHERE (mean_no2 IS NOT NULL)::INT + (mean_o3 IS NOT NULL)::INT + (mean_pm10 IS NOT NULL)::INT + (mean_pm25 IS NOT NULL)::INT + (std_no2 IS NOT NULL)::INT + (std_o3 IS NOT NULL)::INT + (std_pm10 IS NOT NULL)::INT + (std_pm25 IS NOT NULL)::INT + (winter_no2 IS NOT NULL)::INT + (winter_o3 IS NOT NULL)::INT + (winter_pm10 IS NOT NULL)::INT + (winter_pm25 IS NOT NULL)::INT + (summer_no2 IS NOT NULL)::INT + (summer_o3 IS NOT NULL)::INT + (summer_pm10 IS NOT NULL)::INT + (summer_pm25 IS NOT NULL)::INT >= (SELECT (max((mean_no2 IS NOT NULL)::INT) + max((mean_o3 IS NOT NULL)::INT) + max((mean_pm10 IS NOT NULL)::INT) + max((mean_pm25 IS NOT NULL)::INT) + max((std_no2 IS NOT NULL)::INT) + max((std_o3 IS NOT NULL)::INT) + max((std_pm10 IS NOT NULL)::INT) + max((std_pm25 IS NOT NULL)::INT) + max((winter_no2 IS NOT NULL)::INT) + max((winter_o3 IS NOT NULL)::INT) + max((winter_pm10 IS NOT NULL)::INT) + max((winter_pm25 IS NOT NULL)::INT) + max((summer_no2 IS NOT NULL)::INT) + max((summer_o3 IS NOT NULL)::INT) + max((summer_pm10 IS NOT NULL)::INT) + max((summer_pm25 IS NOT NULL)::INT)) // 2 FROM feats)
), filled AS (
  SELECT location_id,
         coalesce(mean_no2, (SELECT quantile_cont(mean_no2, 0.5) FROM kept)) AS mean_no2,
         coalesce(mean_o3, (SELECT quantile_cont(mean_o3, 0.5) FROM kept)) AS mean_o3,
         coalesce(mean_pm10, (SELECT quantile_cont(mean_pm10, 0.5) FROM kept)) AS mean_pm10,
         coalesce(mean_pm25, (SELECT quantile_cont(mean_pm25, 0.5) FROM kept)) AS mean_pm25,
         coalesce(std_no2, (SELECT quantile_cont(std_no2, 0.5) FROM kept)) AS std_no2,
         coalesce(std_o3, (SELECT quantile_cont(std_o3, 0.5) FROM kept)) AS std_o3,
         coalesce(std_pm10, (SELECT quantile_cont(std_pm10, 0.5) FROM kept)) AS std_pm10,
         coalesce(std_pm25, (SELECT quantile_cont(std_pm25, 0.5) FROM kept)) AS std_pm25,
         coalesce(winter_no2, (SELECT quantile_cont(winter_no2, 0.5) FROM kept)) AS winter_no2,
         coalesce(winter_o3, (SELECT quantile_cont(winter_o3, 0.5) FROM kept)) AS winter_o3,
         coalesce(winter_pm10, (SELECT quantile_cont(winter_pm10, 0.5) FROM kept)) AS winter_pm10,
         coalesce(winter_pm25, (SELECT quantile_cont(winter_pm25, 0.5) FROM kept)) AS winter_pm25,
         coalesce(summer_no2, (SELECT quantile_cont(summer_no2, 0.5) FROM kept)) AS summer_no2,
         coalesce(summer_o3, (SELECT quantile_cont(summer_o3, 0.5) FROM kept)) AS summer_o3,
         coalesce(summer_pm10, (SELECT quantile_cont(summer_pm10, 0.5) FROM kept)) AS summer_pm10,
         coalesce(summer_pm25, (SELECT quantile_cont(summer_pm25, 0.5) FROM kept)) AS summer_pm25
  FROM kept
)
SELECT f.location_id,
       CASE WHEN mean_no2 > (SELECT quantile_cont(mean_no2, 0.995) FROM filled) THEN (SELECT quantile_cont(mean_no2, 0.995) FROM filled) ELSE mean_no2 END AS mean_no2,
       CASE WHEN mean_o3 > (SELECT quantile_cont(mean_o3, 0.995) FROM filled) THEN (SELECT quantile_cont(mean_o3, 0.995) FROM filled) ELSE mean_o3 END AS mean_o3,
       CASE WHEN mean_pm10 > (SELECT quantile_cont(mean_pm10, 0.995) FROM filled) THEN (SELECT quantile_cont(mean_pm10, 0.995) FROM filled) ELSE mean_pm10 END AS mean_pm10,
       CASE WHEN mean_pm25 > (SELECT quantile_cont(mean_pm25, 0.995) FROM filled) THEN (SELECT quantile_cont(mean_pm25, 0.995) FROM filled) ELSE mean_pm25 END AS mean_pm25,
       CASE WHEN std_no2 > (SELECT quantile_cont(std_no2, 0.995) FROM filled) THEN (SELECT quantile_cont(std_no2, 0.995) FROM filled) ELSE std_no2 END AS std_no2,
       CASE WHEN std_o3 > (SELECT quantile_cont(std_o3, 0.995) FROM filled) THEN (SELECT quantile_cont(std_o3, 0.995) FROM filled) ELSE std_o3 END AS std_o3,
       CASE WHEN std_pm10 > (SELECT quantile_cont(std_pm10, 0.995) FROM filled) THEN (SELECT quantile_cont(std_pm10, 0.995) FROM filled) ELSE std_pm10 END AS std_pm10,
       CASE WHEN std_pm25 > (SELECT quantile_cont(std_pm25, 0.995) FROM filled) THEN (SELECT quantile_cont(std_pm25, 0.995) FROM filled) ELSE std_pm25 END AS std_pm25,
       CASE WHEN winter_no2 > (SELECT quantile_cont(winter_no2, 0.995) FROM filled) THEN (SELECT quantile_cont(winter_no2, 0.995) FROM filled) ELSE winter_no2 END AS winter_no2,
       CASE WHEN winter_o3 > (SELECT quantile_cont(winter_o3, 0.995) FROM filled) THEN (SELECT quantile_cont(winter_o3, 0.995) FROM filled) ELSE winter_o3 END AS winter_o3,
       CASE WHEN winter_pm10 > (SELECT quantile_cont(winter_pm10, 0.995) FROM filled) THEN (SELECT quantile_cont(winter_pm10, 0.995) FROM filled) ELSE winter_pm10 END AS winter_pm10,
       CASE WHEN winter_pm25 > (SELECT quantile_cont(winter_pm25, 0.995) FROM filled) THEN (SELECT quantile_cont(winter_pm25, 0.995) FROM filled) ELSE winter_pm25 END AS winter_pm25,
       CASE WHEN summer_no2 > (SELECT quantile_cont(summer_no2, 0.995) FROM filled) THEN (SELECT quantile_cont(summer_no2, 0.995) FROM filled) ELSE summer_no2 END AS summer_no2,
       CASE WHEN summer_o3 > (SELECT quantile_cont(summer_o3, 0.995) FROM filled) THEN (SELECT quantile_cont(summer_o3, 0.995) FROM filled) ELSE summer_o3 END AS summer_o3,
       CASE WHEN summer_pm10 > (SELECT quantile_cont(summer_pm10, 0.995) FROM filled) THEN (SELECT quantile_cont(summer_pm10, 0.995) FROM filled) ELSE summer_pm10 END AS summer_pm10,
       CASE WHEN summer_pm25 > (SELECT quantile_cont(summer_pm25, 0.995) FROM filled) THEN (SELECT quantile_cont(summer_pm25, 0.995) FROM filled) ELSE summer_pm25 END AS summer_pm25,
       s.station_name, s.city, s.country_code, s.country_name, s.latitude, s.longitude
FROM filled f LEFT JOIN clean_stations s USING (location_id)
