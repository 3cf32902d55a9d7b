-- Stay hours per room type over discharged admissions.
WITH s AS (
  SELECT r.room_type, (epoch_us(x.discharge_date) - epoch_us(x.admission_date)) / 3600000000.0 AS h
  FROM (SELECT DISTINCT * FROM admissions) x JOIN rooms r ON x.room_id = r.room_id
  WHERE x.admission_date IS NOT NULL AND x.discharge_date IS NOT NULL AND x.discharge_date >= x.admission_date
)
SELECT room_type, CAST(count(*) AS BIGINT) AS stays, avg(h) AS mean_hours, min(h) AS min_hours, max(h) AS max_hours
FROM s GROUP BY room_type
