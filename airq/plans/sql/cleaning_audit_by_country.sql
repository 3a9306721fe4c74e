-- needs: clean_stations, readings_conformed, readings_passing_row_rules, rejected_measurements, clean_measurements, iqr_fences
-- Rows per country, normalised parameter and reason, 'kept' for survivors.
SELECT country_code, parameter, reason, count(*) AS rows FROM (
  SELECT country_code,
         trim(lower(parameter), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS parameter,
         reason FROM rejected_measurements
  UNION ALL
  SELECT country_code, parameter, 'kept' FROM clean_measurements
) GROUP BY ALL
