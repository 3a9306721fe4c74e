-- needs: readings_conformed
-- Rows and stations per country, normalised pollutant and unit.
SELECT country_code, parameter, unit, count(*) AS rows, count(DISTINCT location_id) AS stations,
       coalesce(unit = 'µg/m³', false) AS standard
FROM readings_conformed GROUP BY country_code, parameter, unit
