-- Per-type and grand totals of daily rates of rooms used by admissions since 2023-01-01.
WITH u AS (
  SELECT r.room_type, r.daily_rate
  FROM (SELECT DISTINCT * FROM admissions) x JOIN rooms r ON x.room_id = r.room_id
  WHERE x.admission_date >= TIMESTAMP '2023-01-01 00:00:00'
)
SELECT room_type, false AS is_total, CAST(sum(daily_rate) AS DECIMAL(20,2)) AS total_rate, CAST(count(*) AS BIGINT) AS admissions
FROM u GROUP BY room_type
UNION ALL
SELECT NULL, true, CAST(sum(daily_rate) AS DECIMAL(20,2)), CAST(count(*) AS BIGINT) FROM u
