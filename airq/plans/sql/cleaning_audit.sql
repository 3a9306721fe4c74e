-- needs: clean_stations, readings_conformed, readings_passing_row_rules, rejected_measurements
-- Rows surviving each station and reading rule.
WITH st AS (
  SELECT (SELECT count(*) FROM stations) AS s0,
         (SELECT count(*) FROM stations WHERE latitude IS NOT NULL AND NOT (CAST(latitude AS VARCHAR) = 'nan')
            AND longitude IS NOT NULL AND NOT (CAST(longitude AS VARCHAR) = 'nan')) AS s1,
         (SELECT count(DISTINCT location_id) FROM stations WHERE latitude IS NOT NULL AND NOT (CAST(latitude AS VARCHAR) = 'nan')
            AND longitude IS NOT NULL AND NOT (CAST(longitude AS VARCHAR) = 'nan')) AS s2,
         (SELECT count(*) FROM clean_stations) AS s3
), rr AS (
  SELECT (SELECT count(*) FROM measurements_daily) AS r0,
         count(*) FILTER (WHERE reason IN ('missing')) AS f1,
         count(*) FILTER (WHERE reason IN ('missing', 'parameter')) AS f2,
         count(*) FILTER (WHERE reason IN ('missing', 'parameter', 'date_window')) AS f3,
         count(*) FILTER (WHERE reason IN ('missing', 'parameter', 'date_window', 'negative')) AS f4,
         count(*) FILTER (WHERE reason IN ('missing', 'parameter', 'date_window', 'negative', 'physical_limit')) AS f5,
         count(*) FILTER (WHERE reason IN ('missing', 'parameter', 'date_window', 'negative', 'physical_limit', 'iqr')) AS f6,
         count(*) AS f7
  FROM rejected_measurements
), stages AS (
  SELECT 'stations' AS entity, 'input' AS stage, s0 AS rows, 0 AS removed, s0 AS base FROM st
  UNION ALL SELECT 'stations', 'with_coordinates', s1, s0 - s1, s0 FROM st
  UNION ALL SELECT 'stations', 'first_per_id', s2, s1 - s2, s0 FROM st
  UNION ALL SELECT 'stations', 'in_box', s3, s2 - s3, s0 FROM st
  UNION ALL SELECT 'readings', 'input', r0, 0, r0 FROM rr
  UNION ALL SELECT 'readings', 'present', r0 - f1, f1, r0 FROM rr
  UNION ALL SELECT 'readings', 'parameter', r0 - f2, f2 - f1, r0 FROM rr
  UNION ALL SELECT 'readings', 'date_window', r0 - f3, f3 - f2, r0 FROM rr
  UNION ALL SELECT 'readings', 'non_negative', r0 - f4, f4 - f3, r0 FROM rr
  UNION ALL SELECT 'readings', 'physical_limit', r0 - f5, f5 - f4, r0 FROM rr
  UNION ALL SELECT 'readings', 'iqr', r0 - f6, f6 - f5, r0 FROM rr
  UNION ALL SELECT 'readings', 'valid_station', r0 - f7, f7 - f6, r0 FROM rr
)
SELECT entity, stage, rows, removed, CASE WHEN base = 0 THEN NULL ELSE 100.0 * rows / base END AS pct_of_input FROM stages
