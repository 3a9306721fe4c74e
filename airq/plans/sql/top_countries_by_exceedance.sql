-- needs: clean_stations, readings_conformed, readings_passing_row_rules, iqr_fences, clean_measurements
-- Per pollutant, the ten countries with the highest share above the limit.
SELECT parameter, rank, country_code, rows, pct_above_who FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY parameter ORDER BY pct_above_who DESC, country_code) AS INTEGER) AS rank
  FROM (SELECT parameter, country_code, count(*) AS rows, 100.0 * sum(above_who) / count(*) AS pct_above_who
        FROM clean_measurements GROUP BY ALL)
) WHERE rank <= 10
