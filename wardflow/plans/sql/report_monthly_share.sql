-- Appointments per month of 2023 (to 2023-12-31 00:00 inclusive) and each month's share.
WITH k AS (
  SELECT * FROM (SELECT DISTINCT * FROM appointments)
  WHERE date_time BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
), g AS (
  SELECT CAST(month(date_time) AS INTEGER) AS month_number, strftime(date_time, '%B') AS month_name, count(*) AS n
  FROM k GROUP BY 1, 2
)
SELECT month_number, month_name, CAST(n AS BIGINT) AS appointments,
       CAST(round(CAST(n AS DECIMAL(20,0)) * 100 / sum(n) OVER (), 2) AS DECIMAL(5,2)) AS percent
FROM g ORDER BY month_number
