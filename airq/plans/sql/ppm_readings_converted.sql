-- Readings of the three-country preset with NO2 and O3 in µg/m³ instead of ppm, and the WHO flag.
WITH named AS (
  SELECT * REPLACE (
    trim(lower(parameter), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS parameter,
    CASE WHEN CAST(value AS VARCHAR) = 'nan' THEN NULL ELSE value END AS value,
    CASE WHEN CAST(latitude AS VARCHAR) = 'nan' THEN NULL ELSE latitude END AS latitude,
    CASE WHEN CAST(longitude AS VARCHAR) = 'nan' THEN NULL ELSE longitude END AS longitude)
  FROM preset_readings
), converted AS (
  SELECT * EXCLUDE (value, unit, loaded_at),
         CASE WHEN is_ppm AND parameter = 'no2' THEN value * 1880 WHEN is_ppm AND parameter = 'o3' THEN value * 1960 ELSE value END AS value,
         CASE WHEN is_ppm AND parameter IN ('no2', 'o3') THEN 'µg/m³' ELSE unit END AS unit
  FROM (SELECT *, trim(lower(unit)) = 'ppm' AS is_ppm FROM named)
)
SELECT * EXCLUDE (is_ppm),
       CASE WHEN value > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 WHEN 'o3' THEN 100 END
            THEN 1 ELSE 0 END AS above_who
FROM converted
