-- Rows, late rows and largest lag per country and UTC landing month.
SELECT country_code, CAST(date_trunc('month', CAST(timezone('UTC', loaded_at) AS DATE)) AS DATE) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - date > 7) AS late_rows,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - date) AS INTEGER) AS max_lag_days
FROM measurements_daily WHERE date IS NOT NULL GROUP BY ALL
