-- Daily readings with NaN as NULL and the parameter name lower-cased and stripped.
SELECT date, location_id, station_name, city, country_code, country_name,
       CASE WHEN (CAST(latitude AS VARCHAR) = 'nan') THEN NULL ELSE latitude END AS latitude,
       CASE WHEN (CAST(longitude AS VARCHAR) = 'nan') THEN NULL ELSE longitude END AS longitude,
       parameter AS parameter_raw,
       trim(lower(parameter), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS parameter,
       CASE WHEN (CAST(value AS VARCHAR) = 'nan') THEN NULL ELSE value END AS value,
       unit, loaded_at
FROM measurements_daily
