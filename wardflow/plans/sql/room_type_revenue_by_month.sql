-- Stay revenue per room type and month of discharge.
SELECT r.room_type, CAST(date_trunc('month', x.discharge_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(CAST(trunc((epoch_us(x.discharge_date) - epoch_us(x.admission_date)) / 86400000000.0) AS BIGINT) * r.daily_rate) AS DECIMAL(30,2)) AS revenue
FROM (SELECT DISTINCT * FROM admissions) x JOIN rooms r ON x.room_id = r.room_id
WHERE x.admission_date IS NOT NULL AND x.discharge_date IS NOT NULL
GROUP BY 1, 2
