SELECT DISTINCT month,
       CAST(day(last_day(month)) AS INT) AS days_in_month,
       CAST(month - INTERVAL 1 MONTH AS DATE) AS previous_month,
       strftime(month, '%Y-%m') AS month_key,
       month = DATE '2026-06-01' AS is_open,
       month > DATE '2026-06-01' AS is_future
FROM months
