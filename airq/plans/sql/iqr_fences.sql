-- needs: readings_conformed, readings_passing_row_rules
-- Per-series quartiles and fences over the rows passing the row rules, with kept and dropped counts.
SELECT location_id, parameter, q1, q3, lower, upper, n_rows,
       n_kept, n_rows - n_kept AS n_dropped
FROM (
  SELECT f.*, count(*) AS n_rows,
         count(*) FILTER (WHERE r.value BETWEEN f.lower AND f.upper) AS n_kept
  FROM (
    SELECT location_id, parameter, q1, q3, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
    FROM (SELECT location_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
          FROM readings_passing_row_rules GROUP BY location_id, parameter)
  ) f JOIN readings_passing_row_rules r USING (location_id, parameter)
  GROUP BY ALL
)
