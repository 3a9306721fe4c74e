-- Parameter texts as delivered with their row counts.
SELECT parameter, count(*) AS rows FROM measurements_daily GROUP BY parameter
