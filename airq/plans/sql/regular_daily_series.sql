-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- A value for every calendar day of each series, missing days on the line between their measured neighbours.
WITH days AS (
  SELECT location_id, parameter, date, avg(DISTINCT value) AS value FROM clean_measurements GROUP BY ALL
), calendar AS (
  SELECT location_id, parameter, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM days GROUP BY location_id, parameter
), around AS (
  SELECT c.*, d.value AS own, p.date AS before, p.value AS low, n.date AS after, n.value AS high
  FROM calendar c
  LEFT JOIN days d USING (location_id, parameter, date)
  ASOF JOIN days p ON c.location_id = p.location_id AND c.parameter = p.parameter AND c.date >= p.date
  ASOF JOIN days n ON c.location_id = n.location_id AND c.parameter = n.parameter AND c.date <= n.date
)
SELECT location_id, parameter, date,
       coalesce(own, low + (high - low) * (date - before) / (after - before)) AS value,
       own IS NULL AS filled, CASE WHEN own IS NULL THEN after - before - 1 ELSE 0 END AS gap_days
FROM around
